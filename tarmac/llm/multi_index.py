"""Approximate nearest vectors by inner product, through an inverted multi-index over two halves of each vector."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StructField, StructType,
)

from tarmac.llm.tables import read, stored

#: Vectors that the centroids are learned from, at most.
SAMPLE = 20_000
#: Centroids of each half.
CENTROIDS = 128
#: Share of all vectors whose scores are computed for a query, and the number that is always reached.
SHARE, LEAST = 0.4, 5_000
#: Vectors, and queries, that one task holds at a time.
ROWS = 16_384
#: Scores of a task that are held together.
SCORES = 1 << 22
#: Scores this close count as equal until they are computed again in a fixed order of additions.
ROUNDING = 1e-9

_FOUND = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()), StructField("score", DoubleType())])


def near_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, share: float = SHARE, least: int = LEAST
) -> DataFrame:
    """About the ``k`` vectors with the highest inner product for each query vector.

    ``vectors`` holds vec_id and embedding; rows for which ``is_query`` holds are the
    queries, and all rows but those with the query's own id are candidates.
    Each half of a vector is assigned to its nearest centroid, so a pair of
    centroids names a cell.  A query visits cells from the highest score of their
    two centroids down, until they hold ``share`` of all vectors and at least
    ``least``, and scores all vectors in them exactly.  A higher share finds more.

    Every vector is indexed; only the centroids come from a sample.  Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows
    without an id.  Shorter vectors count as filled up with zeros.  Of rows that
    repeat an id, one counts.  Ties go to the smaller vec_id.

    Returns query_id, rank (from 1), vec_id and score.
    """
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where("vec_id IS NOT NULL").where(valid & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows, shortest, size = whole.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if shortest < size:
        zeros = F.array_repeat(F.lit(0).cast(whole.schema["vector"].dataType.elementType), size - F.size("vector"))
        whole = whole.withColumn("vector", F.concat("vector", zeros))
    sample = _sample(whole, rows)
    halves = _centroids(sample[:, : size // 2]), _centroids(sample[:, size // 2 :])
    placed = StructType([
        *whole.schema, StructField("one", IntegerType()), StructField("two", IntegerType()),
    ])
    index = stored(whole.mapInArrow(_assigner(halves), placed), "vector-cells")

    held = np.zeros([len(half) for half in halves], np.int64)
    for one, two, count in index.groupBy("one", "two").count().collect():
        held[one, two] = count
    firsts, parts = _task_groups(held.sum(axis=1))
    query_parts = math.ceil(index.where("is_query").count() / ROWS)
    group = F.get(F.lit(firsts), F.col("one")) + F.pmod(F.xxhash64("vec_id"), F.get(F.lit(parts), F.col("one")))
    entries = index.select("vec_id", "vector", "one", "two", group.cast("int").alias("group"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(0, query_parts - 1)))).alias("part"))
    visits = StructType([
        StructField("query_id", LongType()), whole.schema["vector"], StructField("least", DoubleType()),
        StructField("groups", ArrayType(IntegerType())),
    ])
    wanted = max(least, math.ceil(share * rows))
    queries = index.where("is_query").select("vec_id", "vector").mapInArrow(
        _traversal(halves, held, wanted, firsts, parts), visits)
    queries = queries.select("query_id", "vector", "least", F.explode("groups").alias("group"),
                             F.pmod(F.xxhash64("query_id"), F.lit(max(1, query_parts))).cast("int").alias("part"))
    found = queries.groupBy("group", "part").cogroup(entries.groupBy("group", "part")).applyInArrow(
        _reranker(halves, k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``SAMPLE`` vectors, those with the lowest hashes of their ids."""
    lowest = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= F.lit(int((1 << 30) * min(1, 1.5 * SAMPLE / rows)))
    chosen = vectors.where(lowest).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    return _matrix(chosen["vector"].combine_chunks())


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _centroids(points: np.ndarray, rounds: int = 10) -> np.ndarray:
    """At most ``CENTROIDS`` centres of the points, by Lloyd's iteration from random points."""
    different = np.unique(points, axis=0)
    centres = np.random.default_rng(0).permutation(different)[:CENTROIDS]
    for _ in range(rounds):
        nearest = _nearest(different, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, different)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _assigner(halves: tuple[np.ndarray, np.ndarray]):
    """Adds the nearest centroid of each half to vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, split = _matrix(batch["vector"]), halves[0].shape[1]
            one, two = _nearest(vectors[:, :split], halves[0]), _nearest(vectors[:, split:], halves[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(one, pa.int32()), pa.array(two, pa.int32())], names=[*batch.schema.names, "one", "two"])

    return run


def _task_groups(sizes: np.ndarray) -> tuple[list[int], list[int]]:
    """The first task group of each first centroid's vectors, and how many groups they are dealt over.

    Small neighbours share a group, and one with over ``ROWS`` vectors gets several.
    """
    firsts, parts, group, held = [], [], 0, 0
    for size in sizes.tolist():
        if held and held + size > ROWS:
            group, held = group + 1, 0
        firsts.append(group)
        parts.append(max(1, math.ceil(size / ROWS)))
        held += size
        if parts[-1] > 1:
            group, held = group + parts[-1], 0
    return firsts, parts


def last_cell_score(one: np.ndarray, two: np.ndarray, held: np.ndarray, wanted: int) -> float:
    """The score of the last cell visited when cells are taken from the highest score down until they hold ``wanted``.

    ``one`` and ``two`` are the scores of each half's centroids; a cell's score is their
    sum.  The heap holds the best open cell of each first centroid reached so far.
    """
    by_one, by_two = np.argsort(-one), np.argsort(-two)
    one, two, counts = one[by_one].tolist(), two[by_two].tolist(), held[np.ix_(by_one, by_two)].tolist()
    heap, seen, score = [(-one[0] - two[0], 0, 0)], 0, math.inf
    while heap and seen < wanted:
        score, i, j = heap[0]
        seen += counts[i][j]
        if j + 1 < len(two):
            heapq.heapreplace(heap, (-one[i] - two[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
    return -score


def _traversal(halves, held: np.ndarray, wanted: int, firsts: list[int], parts: list[int]):
    """Finds the cells of each query: the score that they reach at least, and the task groups that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = halves[0].shape[1]
        for batch in batches:
            vectors = _matrix(batch["vector"])
            scores, groups = [], []
            for one, two in zip(vectors[:, :split] @ halves[0].T, vectors[:, split:] @ halves[1].T, strict=True):
                scores.append(last_cell_score(one, two, held, wanted) - ROUNDING)
                reached = np.flatnonzero(one + two.max() >= scores[-1]).tolist()
                groups.append(sorted({firsts[i] + part for i in reached for part in range(parts[i])}))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(scores, pa.float64()), pa.array(groups, pa.list_(pa.int32()))],
                names=["query_id", "vector", "least", "groups"])

    return run


def _reranker(halves, k: int):
    """The ``k`` best entries of a task group for each query, by exact scores of the cells it visits."""

    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and entries.num_rows:
            query_ids, first = np.unique(queries["query_id"].to_numpy(), return_index=True)
            wanted, least = _matrix(queries["vector"].combine_chunks())[first], queries["least"].to_numpy()[first]
            ids, first = np.unique(entries["vec_id"].to_numpy(), return_index=True)
            cells = entries["one"].to_numpy()[first] * len(halves[1]) + entries["two"].to_numpy()[first]
            order = np.argsort(cells, kind="stable")
            ids, cells, vectors = ids[order], cells[order], _matrix(entries["vector"].combine_chunks())[first[order]]
            at_once = max(1, SCORES // len(ids))
            for start in range(0, len(query_ids), at_once):
                some = slice(start, start + at_once)
                found.append(_best(query_ids[some], wanted[some], least[some], ids, vectors, cells, halves, k))
        return pa.table([pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], names=_FOUND.names)

    return run


def _best(query_ids, queries, least, ids, vectors, cells, halves, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of the ``k`` best vectors in the cells each query visits, ties included."""
    split = halves[0].shape[1]
    one, two = queries[:, :split] @ halves[0].T, queries[:, split:] @ halves[1].T
    scores = np.full((len(queries), len(ids)), -np.inf)
    edges = np.append(np.flatnonzero(np.diff(cells, prepend=-1)), len(cells)).tolist()
    for start, end in zip(edges, edges[1:], strict=False):
        i, j = divmod(int(cells[start]), len(halves[1]))
        visiting = np.flatnonzero(one[:, i] + two[:, j] >= least)
        if len(visiting):
            scores[visiting, start:end] = queries[visiting] @ vectors[start:end].T
    _, query, own = np.intersect1d(query_ids, ids, return_indices=True)
    scores[query, own] = -np.inf
    last = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
    rows, columns = np.nonzero((scores >= last[:, None] - ROUNDING) & (scores > -np.inf))
    exact = np.empty(len(rows))
    for at in range(0, len(rows), ROWS):
        piece = slice(at, at + ROWS)
        exact[piece] = (queries[rows[piece]] * vectors[columns[piece]]).sum(axis=1)
    order = np.lexsort((ids[columns], -exact, rows))
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    chosen = order[place < k]
    return query_ids[rows[chosen]], ids[columns[chosen]], exact[chosen]


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """About 20 nearest neighbours of every twentieth vector of the embeddings table among all vectors."""
    return near_vectors(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
