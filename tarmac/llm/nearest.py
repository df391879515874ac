"""Exact nearest vectors by inner product, through a coarse copy of the vectors (a vector-approximation file)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from tarmac.llm.tables import read, stored

#: Vectors scanned together, and queries that scan them together.
BLOCK, QUERIES = 1024, 128
#: Vectors, and queries, that meet in one task.
PER_TASK = 65536
#: Cells that each dimension is cut into; a cell's number takes one byte.
CELLS = 256

_BLOCKS = StructType([StructField("size", IntegerType()), StructField("first", LongType())]).add("ids", BinaryType())
_QUERIES = StructType(_BLOCKS.fields + [StructField("queries", BinaryType())])
_APPROXIMATION = StructType(_BLOCKS.fields + [StructField(name, BinaryType()) for name in ("low", "width", "cells")])
_BOUNDS = StructType([StructField(name, LongType()) for name in ("query_id", "vec_id")]).add("low", DoubleType()).add("high", DoubleType())
_SCORES = StructType([StructField(name, LongType()) for name in ("query_id", "vec_id", "score")])


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector, exactly.

    ``vectors`` holds vec_id and embedding; rows for which ``is_query`` holds are the
    queries, and all rows but the query's own id are candidates.  Components are
    turned into floor(scale * x) first, so scores are integers and ties are real; they
    go to the smaller vec_id.  Scores have to fit in 64 bits.  Only vectors of equal size are
    compared.  Vectors that are null, empty or hold a null or non-finite component take
    no part.  Of rows that share a vec_id, the one with the largest vector counts.

    The cells of all vectors are stored with one byte for each dimension.  A scan of the
    cells bounds every score from both sides.  Exact vectors are then read from the highest
    possible score down: ``k`` for each query, and after them only those that can still
    reach the ``k`` th best score.

    Returns query_id, rank (from 1), vec_id and score.
    """
    whole = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    whole = whole.select(F.col("vec_id").cast("long"), numbers.alias("vector"), is_query.alias("is_query"))
    exact = stored(whole.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")

    open_rows = stored(_open_rows(_bounds(exact, k), k), "open-rows")
    first = stored(_scores(open_rows.where(F.col("turn") <= k), exact), "first-scores")
    kth = first.groupBy("query_id").agg(F.min("score").alias("kth"))
    later = open_rows.where(F.col("turn") > k).join(kth, "query_id").where("high >= kth")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(_scores(later, exact)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _bounds(exact: DataFrame, k: int) -> DataFrame:
    """Lowest and highest possible scores of each query's candidates, from the stored cells.

    Of equal vectors only the ``k`` + 1 smallest ids can be among a query's best.
    """
    alike = Window.partitionBy("vector").orderBy("vec_id")
    distinct = exact.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1)
    rows = stored(_blocks(distinct, BLOCK, _cells, _APPROXIMATION), "cells")
    queries = stored(_blocks(exact.where("is_query"), QUERIES, lambda numbers: [numbers], _QUERIES), "queries")
    row_parts, query_parts = _parts(rows.count(), queries.count(), exact.sparkSession.sparkContext.defaultParallelism)

    def dealt(blocks: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        """Each block in one of its side's parts, once for each part of the other side."""
        each = blocks.withColumn(own_name, F.pmod(F.xxhash64("first"), F.lit(own))).drop("first")
        return each.withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    key = ["size", "row_part", "query_part"]
    asked = dealt(queries.withColumnRenamed("ids", "query_ids"), query_parts, row_parts, "query_part", "row_part")
    held = dealt(rows, row_parts, query_parts, "row_part", "query_part")
    tasks = row_parts * query_parts
    pairs = asked.repartition(tasks, *key).hint("merge").join(held.repartition(tasks, *key), key)
    return pairs.drop("row_part", "query_part").mapInArrow(_scanner(k), _BOUNDS)


def _parts(rows: int, queries: int, cores: int) -> tuple[int, int]:
    """Parts that row blocks and query blocks are dealt to, so that every core has several pairs of parts.

    Small tables are cut by queries first: every part of the rows gives each query ``k`` candidates or more.
    """
    query_parts = max(min(queries, 4 * cores), -(-queries * QUERIES // PER_TASK), 1)
    row_parts = max(min(rows, 4 * cores // query_parts), -(-rows * BLOCK // PER_TASK), 1)
    return row_parts, query_parts


def _blocks(
    vectors: DataFrame, most: int, contents: Callable[[np.ndarray], list[np.ndarray]], schema: StructType
) -> DataFrame:
    """The vectors of each task in blocks of equal dimension, with ``most`` vectors at the most."""
    arrow = to_arrow_schema(schema)

    def block(ids: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        values = [numbers.shape[1], int(ids[0]), *(part.tobytes() for part in (ids, *contents(numbers)))]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                ids, numbers = same["vec_id"].to_numpy(), same["vector"].flatten().to_numpy().reshape(-1, size)
                if size in held:
                    ids, numbers = (np.concatenate(both) for both in zip(held[size], (ids, numbers), strict=True))
                full = len(ids) - len(ids) % most
                for start in range(0, full, most):
                    yield block(ids[start : start + most], numbers[start : start + most])
                held[size] = ids[full:], numbers[full:]
        for ids, numbers in held.values():
            if len(ids):
                yield block(ids, numbers)

    return vectors.select("vec_id", "vector").mapInArrow(run, schema)


def _cells(vectors: np.ndarray) -> list[np.ndarray]:
    """Each dimension's lowest number, the width of its cells, and every vector's cells."""
    low = vectors.min(axis=0)
    width = (vectors.max(axis=0).astype(float) - low) // CELLS + 1
    return [low.astype(float), width, np.minimum((vectors - low.astype(float)) // width, CELLS - 1).astype(np.uint8)]


class Candidates:
    """Rows that may be among the ``k`` best of a block of queries, after any number of row blocks."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries.astype(float), k
        self.best = np.full((len(ids), k), -np.inf)
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(self, ids: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray) -> None:
        middles, size = low + cells * width + (width - 1) / 2, np.abs(self.queries)
        error = (size @ ((width - 1) / 2) + 1e-9 * (size @ np.abs(middles).max(axis=0)))[:, None]
        scores = self.queries @ middles.T
        scores[self.ids[:, None] == ids] = -np.inf
        surely = np.concatenate([self.best, scores - error], axis=1)
        self.best = np.partition(surely, -self.k, axis=1)[:, -self.k :]
        query, row = np.nonzero((scores + error >= self.best[:, :1]) & (scores > -np.inf))
        score, error = scores[query, row], error[query, 0]
        self.found.append((query, ids[row], score - error, score + error))

    def bounds(self) -> pa.RecordBatch:
        query, ids, low, high = (np.concatenate(column) for column in zip(*self.found, strict=True))
        left = high >= self.best[query, 0]
        columns = self.ids[query[left]], ids[left], low[left], high[left]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=_BOUNDS.names)


def _scanner(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, None
        for batch in batches:
            for place in range(batch.num_rows):
                row = {name: batch[name][place].as_py() for name in batch.schema.names}
                size = row["size"]
                if held is None or block != (size, row["query_ids"]):
                    if held is not None:
                        yield held.bounds()
                    block = size, row["query_ids"]
                    queries = np.frombuffer(row["queries"], np.int64).reshape(-1, size)
                    held = Candidates(np.frombuffer(row["query_ids"], np.int64), queries, k)
                low, width = np.frombuffer(row["low"]), np.frombuffer(row["width"])
                held.add(np.frombuffer(row["ids"], np.int64), low, width, np.frombuffer(row["cells"], np.uint8).reshape(-1, size))
        if held is not None:
            yield held.bounds()

    return run


def _open_rows(bounds: DataFrame, k: int) -> DataFrame:
    """Candidates that can reach a query's ``k`` th best sure score, and the turn in which each is read."""
    query = Window.partitionBy("query_id")
    placed = bounds.withColumn("place", F.row_number().over(query.orderBy(F.desc("low"), "vec_id")))
    surely = placed.withColumn("surely", F.min(F.when(F.col("place") <= k, F.col("low"))).over(query)).where("high >= surely")
    turn = F.row_number().over(query.orderBy(F.desc("high"), "vec_id"))
    return surely.select("query_id", "vec_id", "high", turn.alias("turn"))


def _scores(pairs: DataFrame, exact: DataFrame) -> DataFrame:
    """The inner products of pairs of ids, from the exact vectors."""
    rows = exact.select("vec_id", "vector").hint("merge")
    queries = exact.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).hint("merge")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ends = np.cumsum(batch["vector"].value_lengths().to_numpy())
                products = batch["vector"].flatten().to_numpy() * batch["query"].flatten().to_numpy()
                sums = np.add.reduceat(products, np.r_[0, ends[:-1]])
                yield pa.RecordBatch.from_arrays([batch["query_id"], batch["vec_id"], pa.array(sums)], names=_SCORES.names)

    both = pairs.select("query_id", "vec_id").join(rows, "vec_id").join(queries, "query_id")
    return both.select("query_id", "vec_id", "vector", "query").mapInArrow(run, _SCORES)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of the embeddings table among all vectors."""
    return top_k(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
