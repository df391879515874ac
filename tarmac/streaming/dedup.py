"""Dropping flight messages that a later producer run sent again.

Two messages are copies when key and value are byte-equal.  The first copy
is the one sent earliest (ties: lowest partition, then lowest offset).  The
stream remembers where each distinct message was first seen and writes a message
only when that is news.  So a replay adds nothing, and copies may be any time apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.streaming.sinks import change_writer

OUTPUT = ["partition_no", "msg_offset", "sent_at", "msg_key", "msg_value"]


def first_copies(messages: DataFrame) -> DataFrame:
    """Earliest copy per (msg_key, msg_value); works on batch and streaming input.

    ``min`` of a (sent_at, partition_no, msg_offset) struct is combined map-side,
    so a message replayed very many times is reduced before the shuffle.
    """
    first = F.min(F.struct("sent_at", "partition_no", "msg_offset")).alias("first")
    return messages.groupBy("msg_key", "msg_value").agg(first)


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(F.col("first.partition_no").alias("partition_no"), F.col("first.msg_offset").alias("msg_offset"),
                     F.col("first.sent_at").alias("sent_at"), "msg_key", "msg_value")


def start_dedup_stream(spark: SparkSession, log, path: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Write each first copy of the flights topic to ``path`` once, however often its message is sent again.

    For every distinct message the stream keeps a digest and the place of its first
    copy.  A batch looks up only its own digests there, and the new first copies are
    fetched from its own range of the log, so its work does not grow with what came
    before.  On a cluster, keep this state in the RocksDB state store.
    """
    messages = log.stream(spark, "flights").select(
        _digest().alias("digest"), "sent_at", "partition_no", "msg_offset", F.current_timestamp().alias("arrived"))
    seen = messages.groupBy("digest").agg(
        F.min(F.struct("sent_at", "partition_no", "msg_offset", "arrived")).alias("first"), F.max("arrived").alias("arrived"))
    w = (seen.writeStream.outputMode("update").foreachBatch(_new_copies_writer(log, path))
         .option("checkpointLocation", checkpoint).queryName(f"dedup_{uuid.uuid4().hex[:6]}"))
    w = w.trigger(availableNow=True) if drain else w.trigger(processingTime="30 seconds")
    return w.start()


def _new_copies_writer(log, path: str):
    """Writes the messages whose first copy arrived in the batch itself.

    All rows of a batch carry the same time of arrival, also when it is tried again.
    """
    write = change_writer(path)

    def write_new(batch: DataFrame, batch_id: int) -> None:
        first = ["first.partition_no", "first.msg_offset"]
        new = batch.where("first.arrived = arrived").select("digest", "first.sent_at", *first).persist()
        try:
            ranges = new.groupBy("partition_no").agg(F.min("msg_offset"), F.max("msg_offset")).collect()
            messages = log.read_range(batch.sparkSession, "flights", {row[0]: (row[1], row[2]) for row in ranges})
            found = messages.drop("sent_at").join(new, ["partition_no", "msg_offset"])
            write(found.select("msg_key", "msg_value", F.struct("sent_at", *(c.split(".")[1] for c in first)).alias("first"),
                               "digest"), batch_id)
        finally:
            new.unpersist()

    return write_new


def _digest() -> Column:
    """One digest of key and value; the key's length keeps the two apart."""
    length = F.coalesce(F.octet_length("msg_key"), F.lit(-1)).cast("string").cast("binary")
    key, value = (F.coalesce(F.col(c), F.lit("").cast("binary")) for c in ("msg_key", "msg_value"))
    return F.sha2(F.concat(length, F.lit(":").cast("binary"), key, value), 256)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    first = "first struct<sent_at timestamp, partition_no int, msg_offset bigint>"
    return spark.read.schema(f"msg_key binary, msg_value binary, {first}, digest string, batch_id bigint").parquet(path)


def read_first_copies(spark: SparkSession, path: str) -> DataFrame:
    """The first copy of every distinct message; an earlier copy that arrived late replaces a later one."""
    resolved = _stored(spark, path).groupBy("msg_key", "msg_value").agg(F.min("first").alias("first"))
    return _flatten(resolved)


def first_copies_batch(messages: DataFrame) -> DataFrame:
    """Batch form of the same rule, for logs read as tables."""
    return _flatten(first_copies(messages.select(*OUTPUT)))


# Equivalent SQL (DuckDB): the first copy of every distinct flight message.
FIRST_COPIES_SQL = """
SELECT partition_no, msg_offset, sent_at, msg_key, msg_value FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY sent_at, partition_no, msg_offset) AS rn
  FROM topic_messages WHERE topic = 'flights') AS r
WHERE rn = 1
"""
