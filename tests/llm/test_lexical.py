"""Ranked lexical search against a direct computation over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tarmac.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def _ranking(docs, items, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if doc_id is not None]
    total = sum(1 for _, held in counts if held)
    length = sum(held.total() for _, held in counts)
    documents = Counter(term for _, held in counts for term in held)
    for item in sorted({item for item, _ in items if item is not None}):
        terms = {term for other, text in items if other == item for term in _terms(text)}
        scores = []
        for doc_id, held in counts:
            score = 0
            for term in terms & held.keys():
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * documents[term] + 1)))
                damping = 10 + 90 * held.total() * total // length
                score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * damping))
            if score:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc_id, -score


def _text(rng, words, vocabulary):
    return rng.choice([" ", ", ", "\n"]).join(
        rng.choice("aÉλZ") + str(min(int(rng.expovariate(0.1)), vocabulary)) for _ in range(words))


@pytest.mark.parametrize(("block", "terms_at_once"), [(8192, 200_000), (16, 30)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block, terms_at_once):
    monkeypatch.setattr(lexical, "BLOCK", block)
    monkeypatch.setattr(lexical, "TERMS_AT_ONCE", terms_at_once)
    rng = random.Random(5)
    docs = [(i, _text(rng, rng.randrange(80), 60)) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "¡!-_"), (None, "a1 a2")]
    docs.append((2003, "a1 " * 50_000))
    items = [(i, _text(rng, rng.randrange(1, 40), 70)) for i in range(25)]
    items += [(7, "a3 a4"), (50, None), (51, "nowhere"), (52, docs[7][1]), (None, "a1")]
    found = lexical.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == sorted(_ranking(docs, items, 10))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.best_documents(docs.limit(0), items).count() == 0
    assert lexical.best_documents(docs, items.limit(0)).count() == 0
