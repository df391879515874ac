"""The corpus pipeline on documents made up for the test, and the limits of its operators."""

from __future__ import annotations

import base64
import gzip
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac import workspace
from tarmac.llm import credentials, language, personal

VOCABULARY = [f"{a}{b}{c}" for a in ("ba", "de", "mi", "so") for b in ("ran", "lot", "fen", "gul") for c in ("o", "ish", "er", "")]


def _prose(rng, words=80):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def _stages(spark, docs, folder):
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, folder)
        yield name, kept


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: clean ones, toxic ones, copies, a leaked test item, a phone number and repeated rows."""
    rng, path = random.Random(8), workspace.new_run_dir(spark, "pipeline-test")
    item = _prose(rng, 30)
    texts = {i: _prose(rng) for i in range(200)}
    texts |= {200 + i: f"{_prose(rng, 30)} vile scum idiots {_prose(rng, 20)} filthy scum" for i in range(60)}
    texts |= {300: texts[3], 301: texts[4].upper(), 302: f"{_prose(rng)} {item} {_prose(rng)}", 303: _prose(rng) + " mail a.b@example.org"}
    rows = [*texts.items(), (5, texts[5]), (None, _prose(rng))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 300)) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, text = {}, {}
    for name, kept in _stages(spark, docs, folder):
        rows = kept.collect()
        ids[name] = sorted(row.doc_id for row in rows)
        if name == "personal data":
            text = {row.doc_id: row.text for row in rows}
    clean = set(range(200)) | {302, 303}
    assert clean <= set(ids["toxicity"]) <= clean | {300, 301}
    assert ids["near duplicates"] == sorted(clean)
    assert ids["benchmark decontamination"] == ids["personal data"] == sorted(clean - {302})
    assert text[303].endswith("mail [EMAIL]")
    assert set(ids["packing"]) == clean - {302}


def test_empty_tables_pass_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(kept.count() == 0 for _, kept in _stages(spark, docs, folder))


def test_secrets_behind_a_large_layer_and_across_an_edge(monkeypatch):
    monkeypatch.setattr(credentials, "PIECE", 1 << 20)
    for before in (3 << 20, (1 << 20) - 9):
        layer = b"some words " * (before // 11) + b"." * (before % 11) + b" password=madeup4thetest " + b"more " * 1000
        text = "see " + base64.b64encode(gzip.compress(layer)).decode()
        assert [(span["kind"], span["start"], span["end"]) for span in credentials.secret_spans(text)] == [("assign", 4, len(text))]


def test_places_of_escapes_inside_escapes():
    text = "é " * 1000 + "x%2570assword%253Dmadeup4thetest y"
    found = [(span["start"], span["end"]) for span in credentials.secret_spans(text)]
    assert found == [(text.index("%2570"), text.index(" y"))]


def test_letterless_texts_have_no_language_and_vowel_signs_stay():
    assert [language.letters(text) for text in ("½ ²", "Ⅷ", "42 _", "हिन्दी 7", "́")] == ["", "", "", "हिन्दी", ""]


def test_close_languages_are_rejected_but_named(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, _prose(rng)) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb").alias("label"))
    found = language.languages(docs, labels, min_margin=10.0).collect()
    assert all(row.rejected and row.lang_pred in ("aa", "bb") for row in found)


def test_the_tagger_alone_finds_other_spellings(spark):
    rng = random.Random(4)
    texts = [f"{_prose(rng, 5)} +1 202 555 {rng.randrange(1000, 9999)} {_prose(rng, 5)}" for _ in range(300)]
    texts.append("please call 202-555-0143 before noon")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.found for row in personal.find_personal_data(docs).collect()}
    assert [(span.kind, span.start, span.end, span.by_pattern) for span in found[300]] == [("phone", 12, 24, False)]


def test_time_grows_with_the_number_of_spans():
    votes = personal.Counter({("ip", 16 * i, 16 * i + 11): 1 for i in range(100_000)})
    text = "10.20.30.40 and " * 100_000
    start = time.monotonic()
    assert len(personal._reconciled(text, votes)) == 100_000
    assert time.monotonic() - start < 30
