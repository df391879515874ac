"""Versioned table sink for streams whose every batch restates a whole table.

Each micro-batch writes its table into a partition ``epoch=<batch id>``
(replacing only that partition, so a retried batch rewrites its own output)
and readers take the newest epoch.  A reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))
    return write


def read_latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    latest = df.agg(F.max("epoch")).first()[0]
    return df.where(F.col("epoch") == F.lit(latest)).drop("epoch")


def change_writer(path: str):
    """Append each batch's changed rows under its batch id (idempotent on retry)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write
