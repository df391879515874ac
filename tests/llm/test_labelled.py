"""The bounded training sample against a plain sort of all labelled rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.llm.labelled import labelled_sample


def test_sample_holds_the_lowest_hashes_of_each_label(spark):
    ids = spark.range(20_000)
    docs = ids.select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 != 0, F.lit("text")).alias("text"))
    label = F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 11 != 0, "common")
    labels = ids.select(F.col("id").alias("doc_id"), label.alias("label"))
    got = {(row.doc_id, row.label) for row in labelled_sample(docs, labels, 300).collect()}
    rows = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id")).collect()
    expected = {(row.doc_id, row.label) for name in ("rare", "common")
                for row in [row for row in rows if row.label == name][:300]}
    assert got == expected and len(got) == 500
