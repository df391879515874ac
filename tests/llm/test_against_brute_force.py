"""Corpus operators against direct computation on small tables that the tests build."""

from __future__ import annotations

import base64
import gzip
import random
import urllib.parse

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import credentials, language, nearest, packing, personal, quality, repeats, simhash, tokens, toxicity
from tarmac.llm.components import connected_components
from tarmac.llm.suffixes import sorted_suffixes
from tests.conftest import table_set


def _words(rng, count, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def test_fingerprints_and_groups(spark):
    rng = random.Random(1)
    texts = [_words(rng, rng.randrange(1, 60)) for _ in range(150)]
    texts += [text.replace("w1", "W1", 1) + tail for text in texts[:40] for tail in ("", " w7", " w9 w8")]
    rows = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {}
    for i, text in enumerate(texts):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 4]), 42) for j in range(max(1, len(words) - 3))]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in rows} == {
        i: (f"{prints[i]:016x}", root[i]) for i in prints
    }


def test_large_groups_are_linked_without_all_pairs():
    rng = np.random.default_rng(2)
    values = np.unique(np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)))
    links = simhash.clusters(values, 4)
    assert sum(len(b) for _, b in links) == len(values) - 1


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(200)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(200)}
    assert {row.node: row.root for row in found} == want and len(found) == len(want)


@pytest.mark.parametrize("depth", [5, 16, 50])
def test_suffix_order(depth):
    rng = np.random.default_rng(3)
    for letters in (1, 2, 4):
        text = np.concatenate([np.tile(rng.integers(0, letters, 37), 6), np.zeros(depth + 16, int)]).astype(np.uint8)
        starts = rng.permutation(222)[:150]
        order, group = sorted_suffixes(text, starts, depth)
        keys = [text[start : start + depth].tobytes() for start in starts[order]]
        assert keys == sorted(keys)
        assert [a == b for a, b in zip(keys, keys[1:], strict=False)] == (np.diff(group) == 0).tolist()


def test_repeated_passages(spark):
    rng = random.Random(4)
    passages = [_words(rng, 25) for _ in range(6)] + ["ab" * 60, "é" * 40]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randrange(20) :], _words(rng, rng.randrange(1, 30)), rng.choice(passages)]
        texts.append("".join(rng.sample(parts, rng.randrange(1, 4))))
    docs = spark.createDataFrame([(3 * i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: (bytes(row.kept), row.removed) for row in repeats.without_repeats(docs.repartition(5)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        spans = [data[at : at + 50] for at in range(len(data) - 49)]
        for at, span in enumerate(spans):
            gone[at : at + 50] |= span in seen
        seen.update(spans)
        assert found[3 * i][0] == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(end - start for start, end in found[3 * i][1]) == gone.sum()


def test_wrapped_secrets_are_found_in_place():
    secret = 'token = "0123456789abcdef0123"'  # made up for the test
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for wrapped in (packed, urllib.parse.quote(packed), "".join(f"\\u{ord(c):04x}" for c in secret),
                    base64.b64encode(urllib.parse.quote(secret).encode()).decode()):
        spans = credentials.secret_spans(f"see {wrapped} there")
        assert any(s["kind"] == "assign" and 4 <= s["start"] < s["end"] <= 4 + len(wrapped) for s in spans)
        assert not any(s["by_pattern"] and s["kind"] == "assign" for s in spans)
    assert credentials.secret_spans("token=secret:abcdefghijkl") == []


@pytest.mark.parametrize("data", [
    b"\xef\xbb\xbf%s", b"\x1b[32m%s\x1b[0m", b"name\x00\x00\x00%s\x00\x00", b"caf\xe9 %s", b"x^2 %s", "utf-16", "utf-16-be",
], ids=["byte_order_mark", "colours", "archive", "latin_1", "like_compressed", "utf_16", "utf_16_be"])
def test_secrets_in_encoded_files_of_any_kind(data):
    secret = 'token = "Zq0123456789xyzw"'  # made up for the test
    file = secret.encode(data) if isinstance(data, str) else data % secret.encode()
    spans = credentials.secret_spans(f"see {base64.b64encode(file).decode()} there")
    assert any(s["kind"] == "assign" and not s["by_pattern"] for s in spans)


@pytest.mark.parametrize("before", ["", "-----BEGIN MESSAGE-FILE-----\n", "file: "], ids=["alone", "header", "named"])
@pytest.mark.parametrize("packed", [True, False], ids=["compressed", "plain"])
def test_secrets_in_base64_of_several_lines(before, packed):
    rng = random.Random(7)
    secret = b'token = "Zq0123456789xyzwZq0123456789xyzwZq0123456789xyzw"'  # made up for the test
    noise = _words(rng, 100, 10**6).encode()
    file = gzip.compress(noise) + gzip.compress(noise + b" " + secret) if packed else b"a" * 40 + b" " + secret
    text = f"{before}{base64.encodebytes(file).decode()}The end of it"
    spans = [s for s in credentials.secret_spans(text) if s["kind"] == "assign"]
    assert any(text[s["start"] : s["end"]] == base64.encodebytes(file).decode().strip() for s in spans)


def test_token_ids_equal_the_tokenizers():
    file = tokens.default_tokenizer()
    tokenizer, words = Tokenizer.from_file(file), tokens.WordTokenizer(file)
    texts = ["It's we'LL 'sx ''s", "a.)b .) !!*** THE!! ((#|", "½ ² x² 3½ <|endoftext|> é ΣΑΣ İI ß", "日本 テ 🙂🙂", "a\x1cb\x00 c",
             "Une élève naïve; 12345 mots, ÀÉÎ."]
    for text in [*texts, " ".join(texts)]:
        assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_best_fit_respects_every_capacity():
    rng = np.random.default_rng(5)
    lengths, counts = np.unique(rng.integers(1, 101, 3000), return_counts=True)
    capacity = packing.Capacity(100, 6, 5000)
    pieces = list(zip(lengths.tolist(), counts.tolist(), strict=True))[::-1]
    with pytest.raises(ValueError, match="exceeds"):
        packing.best_fit(pieces, capacity)
    pieces = [(length, count) for length, count in pieces if length * length <= 5000]
    slots = packing.best_fit(pieces, capacity)
    bins: dict[int, list[int]] = {}
    for length, count in pieces:
        mine = slots.length == length
        first, sequence = slots.first[mine], slots.sequence[mine]
        for rank in range(count):
            slot = np.searchsorted(first, rank, side="right") - 1
            bins.setdefault(int(sequence[slot] + rank - first[slot]), []).append(length)
    assert all(sum(b) <= 100 and len(b) <= 6 and sum(x * x for x in b) <= 5000 for b in bins.values())
    assert sum(map(len, bins.values())) == sum(count for _, count in pieces)


def test_exact_search(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 12)).round(1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.top_k(table.repartition(3), F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect()
    whole, want = np.floor(64 * vectors).astype(int), []
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:7]
        want += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert [tuple(row) for row in found] == want


def test_tagger_adds_forms_without_a_pattern():
    model = personal.trained(f"call +1 ({i}02) 555-01{i}3 or pay with 4111 1111 1111 1111 soon {i}" for i in range(2, 9))
    found = personal.tagged_spans(["mail to a.b@example.com, call (302) 555-0143 soon"], model)[0]
    assert {"kind": "email", "start": 8, "end": 23, "by_pattern": True} in found


@pytest.mark.parametrize("scores, truth, least", [
    (quality.document_quality, "quality", 0.9), (toxicity.document_toxicity, "toxic", 0.9),
], ids=["quality", "toxicity"])
def test_held_out_accuracy(spark, sf001, scores, truth, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert held.select(F.avg((F.col("predicted") == F.col(truth)).cast("int"))).first()[0] >= least


def test_toxic_documents_are_found_in_every_language(spark):
    root = table_set("sf0.1")
    toxic = spark.read.parquet(f"{root}/labels.parquet").where("toxic = 1").select("doc_id")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").join(toxic, "doc_id")
    held = toxicity.document_toxicity(spark, root).where("held_out").join(docs, "doc_id")
    recall = {row.lang: row.recall for row in held.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) >= 0.75, recall


def test_a_rare_toxic_word_is_learned(spark):
    common = ["amber", "birch", "cedar", "dahlia", "elder", "fennel", "ginger"]  # stand-ins for toxic words, made up for the test
    words = ["seldom" if i % 125 == 0 else common[i % 7] for i in range(2500)] + ["plain"] * 2500
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    scores = toxicity.toxicity_scores(docs, docs.select("doc_id", (F.col("doc_id") < 2500).cast("int").alias("label")))
    found = {row.doc_id: row.score for row in scores.where("doc_id IN (0, 2500)").collect()}
    assert found[0] > 0.5 > found[2500]


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert held.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95
