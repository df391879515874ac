"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

#: Hash ranges that labelled rows are counted in: 2 to this power.
RANGE_BITS = 12


def fold(folds: int) -> Column:
    """The fold a document belongs to, from its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` documents of each label: doc_id, label and the whole text.

    ``labels`` holds doc_id and label; rows lacking either are left out.  Rows
    are taken in the order of a hash of doc_id, so the sample is the same on each
    run and free of the table's order.  Its size is bounded by ``per_label``,
    which makes it safe to broadcast its ids and to train on one machine.
    """
    by_hash = Window.partitionBy("label").orderBy("hash", "doc_id")
    chosen = _lowest_ranges(labels.dropna(subset=["doc_id", "label"]).select("doc_id", "label"), per_label)
    chosen = chosen.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_label)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id"), "labelled-sample")


def _lowest_ranges(labels: DataFrame, per_label: int) -> DataFrame:
    """The rows in as many of the lowest hash ranges as hold ``per_label`` rows of each label.

    Only these need sorting, so no task sorts all rows of a frequent label.
    """
    hashed = labels.withColumn("hash", F.xxhash64("doc_id")).withColumn("range", F.shiftright("hash", 64 - RANGE_BITS))
    below = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy("label", "range").agg(F.count(F.lit(1)).alias("rows"))
    needed = sizes.withColumn("below", F.coalesce(F.sum("rows").over(below), F.lit(0))).where(F.col("below") < per_label)
    return hashed.join(F.broadcast(needed.select("label", "range")), ["label", "range"])
