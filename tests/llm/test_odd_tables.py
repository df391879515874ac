"""Every corpus operator on nulls, empty and very long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    contamination, credentials, language, nearest, packing, personal, quality, repeats, simhash, tokens, toxicity,
)

COLUMNS = ("score long, label string, found long, fingerprint long, gram long, context string, task string, place string, "
           "length string, offset string, words string, hash string, bits string, kept string, is_query string")
PROSE = "the quick brown fox jumps over the lazy dog near the river bank "


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    texts = [None, "", " \n\t ", PROSE, PROSE, "é" * 70, PROSE * 3000, "\U0001f642 \x00 ok"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, PROSE), (None, PROSE)]
    table = spark.createDataFrame(rows if request.param == "odd" else [], "doc_id long, text string")
    return table.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, COLUMNS.split(", "))))


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))


@pytest.mark.parametrize("operator", [
    simhash.near_duplicate_groups,
    credentials.find_secrets,
    personal.find_personal_data,
    personal.redacted,
    lambda docs: quality.quality_scores(docs, _labels(docs)),
    lambda docs: toxicity.toxicity_scores(docs, _labels(docs)),
    lambda docs: language.languages(docs, docs.select("doc_id", F.lit("en").alias("label"))),
], ids=["near_duplicates", "secrets", "personal_data", "redacted", "quality", "toxicity", "language"])
def test_one_row_for_each_document(docs, operator):
    result = operator(docs)
    assert sorted(map(str, (row.doc_id for row in result.collect()))) == sorted(str(r.doc_id) for r in docs.collect())


def test_rows_without_an_id_are_left_out_of_passages(docs):
    kept = repeats.without_repeats(docs).collect()
    assert len(kept) == docs.where("doc_id IS NOT NULL").count()
    by_id = {row.doc_id: bytes(row.kept) for row in kept}
    if by_id:
        assert by_id[3] == PROSE.encode() and by_id[4] == b"" and by_id[0] == b""


def test_contained_items(docs, spark):
    items = spark.createDataFrame([(1, PROSE), (2, None), (3, ""), (None, PROSE)], "item_id long, text string")
    found = contamination.contained_items(docs, items.withColumn("hash", F.lit("x"))).collect()
    want = {(i, 1) for i in (3, 4, 6)} if docs.count() else set()
    assert {(row.doc_id, row.item_id) for row in found} == want and len(found) == len(want)


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, PROSE), (2, "brown fox"), (3, "fox and brown dog")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Brown fox"), (2, "jumps over the lazy"), (3, "lazy fox"), (4, PROSE)], "item_id long, text string")
    found = contamination.contained_items(docs, items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 1), (1, 2), (1, 4), (2, 1)]


def test_packing_keeps_every_piece(docs):
    pieces = tokens.token_pieces(docs, tokens.default_tokenizer(), 4096, 1)
    others = ["rank", "from", "task", "place", "held", "piece_no"]
    named = pieces.select("*", *(F.lit(name).alias(name) for name in others), F.lit("old").alias("offset"))
    rows = packing.packed(named).collect()
    assert all(row[name] == name for row in rows for name in others)
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0) and len(row.ids) == 4 * row.length
        ends[row.sequence_id] = row.offset + row.length
    assert len(rows) == pieces.count() and all(end <= 4096 for end in ends.values())


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, []),
            (6, [1.0]), (7, [-1.0, -1.0]), (None, [1.0, 1.0]), (8, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("size", F.lit("x"))
    found = nearest.top_k(vectors, F.col("vec_id") % 2 == 0, 5).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 5120), (0, 2, 7, -6144)]
    assert nearest.top_k(vectors.limit(0), F.lit(True), 5).count() == 0
