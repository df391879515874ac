"""Routing undecodable messages to a quarantine dataset.

A message is malformed when its value is not valid UTF-8 text holding one
JSON object (truncated text, arrays, bare values).  Two streaming queries
read the same log, each with its own checkpoint: one appends malformed
messages, raw bytes included, to the quarantine dataset; the other decodes
the well-formed messages of each topic into bronze.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.schemas import BRONZE_SCHEMAS
from tarmac.sources.messages import decode_messages, is_well_formed
from tarmac.streaming.bronze import BronzeTarget

QUARANTINE_COLUMNS = ["topic", "partition_no", "msg_offset", "msg_value"]


def malformed_messages(messages: DataFrame) -> DataFrame:
    return messages.where(~is_well_formed(F.col("msg_value"))).select(*QUARANTINE_COLUMNS)


def start_quarantine(spark: SparkSession, log, path: str, checkpoint: str) -> StreamingQuery:
    return (malformed_messages(log.stream(spark)).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .queryName(f"quarantine_{uuid.uuid4().hex[:6]}").start(path))


def start_clean_bronze(spark: SparkSession, log, topic: str, target: BronzeTarget) -> StreamingQuery:
    """Bronze stream of ``topic`` that passes on only well-formed messages."""
    good = log.stream(spark, topic).where(is_well_formed(F.col("msg_value")))
    return (decode_messages(good, BRONZE_SCHEMAS[topic]).writeStream.format("parquet")
            .option("checkpointLocation", target.checkpoint).trigger(availableNow=True)
            .queryName(f"bronze_ok_{topic}_{uuid.uuid4().hex[:6]}").start(target.data))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined messages; none if the stream never had a batch to write."""
    schema = "topic string, partition_no int, msg_offset bigint, msg_value binary"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


# Equivalent SQL (DuckDB): messages that are not one JSON object.
MALFORMED_MESSAGES_SQL = """
SELECT topic, partition_no, msg_offset, msg_value FROM topic_messages
WHERE NOT CASE WHEN json_valid(decode(msg_value)) THEN json_type(decode(msg_value)) = 'OBJECT' ELSE false END
"""
