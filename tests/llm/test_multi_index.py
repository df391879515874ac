"""The inverted multi-index against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import multi_index


def _neighbours(vectors, queries, k):
    """(query, rank, id) by inner product, ties to the smaller id."""
    for query in queries:
        others = sorted((-float((vectors[query] * vector).sum()), i) for i, vector in vectors.items() if i != query)
        yield from ((query, rank, i) for rank, (_, i) in enumerate(others[:k], 1))


def _table(spark, vectors):
    rows = [(i, [float(x) for x in vector]) for i, vector in vectors.items()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    table = {i: rng.normal(size=24).astype(np.float32).astype(float) for i in range(3000)}
    return table | {3000 + i: table[20] for i in range(1000)}


def test_all_cells_give_the_exact_neighbours(spark, vectors, monkeypatch):
    monkeypatch.setattr(multi_index, "ROWS", 700)  # several tasks for the cell of the repeated vector, and for the queries
    found = multi_index.near_vectors(_table(spark, vectors), F.col("vec_id") % 5 == 0, k=7, share=1.0).collect()
    assert sorted((row.query_id, row.rank, row.vec_id) for row in found) == sorted(
        _neighbours(vectors, [i for i in vectors if i % 5 == 0], 7))
    assert all(row.score == (vectors[row.query_id] * vectors[row.vec_id]).sum() for row in found)


def test_a_share_of_the_cells_gives_most_neighbours(spark, vectors):
    single = {i: vector for i, vector in vectors.items() if i < 3000}
    found = multi_index.near_vectors(_table(spark, single), F.col("vec_id") % 20 == 0, k=10, share=0.5, least=0).collect()
    want = {(query, i) for query, _, i in _neighbours(single, range(0, 3000, 20), 10)}
    assert len(found) == len(want)
    assert len(want & {(row.query_id, row.vec_id) for row in found}) >= 0.9 * len(want)


def test_cells_are_visited_from_the_best_pair_down():
    rng = np.random.default_rng(6)
    for _ in range(50):
        one, two, held = rng.normal(size=7), rng.normal(size=5), rng.integers(0, 4, (7, 5))
        order = np.argsort(-(one[:, None] + two).ravel())
        for wanted in (1, 10, held.sum(), 1000):
            last = order[min(np.searchsorted(held.ravel()[order].cumsum(), wanted), len(order) - 1)]
            assert multi_index.last_cell_score(one, two, held, wanted) == one[last // 5] + two[last % 5]


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (1, [1.0, 0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, []), (6, [0.0, 0.0]), (7, [-1.0]), (None, [1.0, 1.0]), (8, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", F.lit("x"))
    found = multi_index.near_vectors(vectors, F.col("vec_id") % 2 == 0, 5).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 1.25), (0, 2, 7, -1.0)]
    assert multi_index.near_vectors(vectors.limit(0), F.lit(True), 5).count() == 0
    assert multi_index.near_vectors(vectors, F.lit(False), 5).count() == 0
