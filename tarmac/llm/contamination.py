"""Benchmark items that occur in documents, found by size-partitioned MinHash containment search."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import read, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Sketch rows that are broadcast at most; a larger benchmark is joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Each document with each item (item_id, text) that it holds at least ``min_containment`` of.

    Containment is the share of the item's distinct word shingles that occur in the
    document, however long the document is.  Items fall into partitions by size, and
    each partition has its own sketch length: so many of an item's smallest shingle
    hashes that a document holding enough of the item must hold one of them.  Documents
    that meet a sketch are candidates, and the shingles themselves decide.  Words are
    runs of letters and digits in lower case.  An item of fewer words is one shingle,
    which documents are searched for at its own length.  A text without words, null or
    empty, matches nothing.

    Returns doc_id, item_id, shared and total (shingles) and containment, once for each
    pair.  Rows without an id are left out.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", _words("text").alias("words"))
    wanted = items.where("item_id IS NOT NULL").select("item_id", _words("text").alias("words")).where("size(words) > 0")
    short = wanted.where(F.size("words") < shingle_words).select(F.size("words").alias("size")).distinct().collect()
    lengths = [shingle_words, *sorted(row.size for row in short)]
    shingles = wanted.select("item_id", F.explode(_shingles(shingle_words)).alias("shingle")).distinct()
    shingles = stored(shingles.withColumn("hash", F.xxhash64("shingle")), "item-shingles")

    by_hash = Window.partitionBy("item_id").orderBy("hash", "shingle")
    sized = shingles.withColumn("total", F.count("*").over(Window.partitionBy("item_id")))
    sketches = sized.withColumn("place", F.row_number().over(by_hash)).where(
        F.col("place") <= _sketch_length(F.col("total"), min_containment)
    )
    small = shingles.count() <= max_broadcast_rows
    hint = F.broadcast if small else (lambda df: df)

    hashes = texts.where("size(words) > 0").select("doc_id", F.explode(_of_lengths(_hashes, lengths)).alias("hash"))
    candidates = hashes.join(hint(sketches.select("hash", "item_id")), "hash").select("doc_id", "item_id").distinct()
    candidates = stored(candidates, "candidates")

    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    found = suspects.select("doc_id", F.explode(_of_lengths(_shingles, lengths)).alias("shingle"))
    shared = found.join(hint(shingles.select("shingle", "item_id")), "shingle").distinct()
    totals = shingles.groupBy("item_id").agg(F.count("*").alias("total"))
    counted = shared.groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")).join(hint(totals), "item_id")
    return (
        counted.withColumn("containment", F.col("shared") / F.col("total"))
        .where(F.col("shared") >= F.ceil(F.col("total") * min_containment - 1e-9))
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", "shared", "total", "containment")
    )


def _sketch_length(total: Column, min_containment: float) -> Column:
    """Hashes to keep of an item with ``total`` shingles, by the largest size of its partition.

    Partitions double in size.  A document that holds enough of an item lacks at most
    the rest, so one hash more than that cannot be missed.
    """
    largest = F.pow(2.0, F.ceil(F.log2(total.cast("double"))))
    return F.floor(largest * (1 - min_containment) + 1e-9) + 1


def _words(column: str) -> Column:
    text = F.lower(F.coalesce(F.col(column), F.lit("")))
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _starts(size: int) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))


def _shingles(size: int) -> Column:
    return F.transform(_starts(size), lambda at: F.array_join(F.slice("words", at, size), " "))


def _hashes(size: int) -> Column:
    return F.transform(_starts(size), lambda at: F.xxhash64(F.array_join(F.slice("words", at, size), " ")))


def _of_lengths(pieces: Callable[[int], Column], lengths: list[int]) -> Column:
    return pieces(lengths[0]) if len(lengths) == 1 else F.concat(*map(pieces, lengths))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that the documents table holds, by document."""
    return contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
