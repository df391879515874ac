"""The exact vector search through stored cells, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import nearest


def _best(vectors, queries, k):
    """(query, rank, id, score) by integer inner product, ties to the smaller id."""
    for query in queries:
        scores = {i: int(vector @ vectors[query]) for i, vector in vectors.items() if i != query and len(vector) == len(vectors[query])}
        ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
        yield from ((query, rank, i, score) for rank, (i, score) in enumerate(ranked, 1))


@pytest.mark.parametrize("spread", [1, 500])
def test_search_over_many_blocks(spark, monkeypatch, spread):
    """With a wide spread, several numbers share a cell and the bounds leave doubt."""
    monkeypatch.setattr(nearest, "BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERIES", 10)
    monkeypatch.setattr(nearest, "PER_TASK", 200)
    rng = np.random.default_rng(8)
    vectors = {i: np.floor(64 * spread * rng.normal(size=10 if i % 7 else 3)).astype(int) for i in range(1500)}
    vectors |= {1500 + i: vectors[20] for i in range(300)}  # one vector many times: ties go to the smaller ids
    table = spark.createDataFrame([(i, (v / 64).tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = nearest.top_k(table.repartition(3), F.col("vec_id") % 20 == 0, 7).collect()
    want = list(_best(vectors, [i for i in vectors if i % 20 == 0], 7))
    assert sorted(tuple(row) for row in found) == want


def test_rows_that_share_an_id_count_once(spark):
    rows = [(0, [1.0]), (0, [2.0]), (1, [1.0]), (1, [1.0]), (2, [3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.top_k(vectors, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 2, 2 * 3 * 4096), (0, 2, 1, 2 * 4096)]


def test_neighbours_of_the_embeddings_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.floor(64 * np.array(row.embedding, float)).astype(int) for row in table}
    found = nearest.embedding_neighbours(spark, sf0001)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    want = list(_best(vectors, [i for i in sorted(vectors) if i % 20 == 0], 20))
    assert sorted(tuple(row) for row in found.collect()) == want


def test_the_scan_reads_cells_and_broadcasts_nothing(spark, sf0001):
    exact = spark.range(3000).select(F.col("id").alias("vec_id"), F.array("id", "id").alias("vector"), (F.col("id") % 20 == 0).alias("is_query"))
    plan = nearest._bounds(exact, 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "vector" not in plan
