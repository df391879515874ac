"""Topic log to bronze Parquet datasets with Structured Streaming.

Each topic streams into its own bronze location with its own checkpoint.
The Parquet file sink commits files through a metadata log inside the
location, and the checkpoint records which source files each batch used, so
a stream stopped at any point (even mid-batch) and restarted with the same
checkpoint and location writes every message exactly once.  A checkpoint
belongs to one location: a replay from the earliest offset always starts a
new generation with both a new location and a new checkpoint.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.schemas import BRONZE_SCHEMAS
from tarmac.sources.messages import decode_messages, decoded_topic_sql


@dataclass(frozen=True)
class BronzeTarget:
    """A bronze dataset location and the checkpoint that belongs to it."""

    data: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, topic: str) -> "BronzeTarget":
        return cls(os.path.join(root, topic, "data"), os.path.join(root, topic, "checkpoint"))


def decoded_topic(spark: SparkSession, log, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of ``topic``, decoded into its bronze schema."""
    stream = (log.stream(spark, topic, max_files_per_trigger) if max_files_per_trigger
              else log.stream(spark, topic))
    return decode_messages(stream, BRONZE_SCHEMAS[topic])


def start_bronze_stream(spark: SparkSession, log, topic: str, target: BronzeTarget,
                        drain: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str = "10 seconds") -> StreamingQuery:
    """Start appending decoded ``topic`` messages to ``target``.

    With ``drain`` the query processes the available backlog (in as many
    batches as the rate limit needs) and then stops; otherwise it keeps
    running on a processing-time trigger.
    """
    w = (decoded_topic(spark, log, topic, max_files_per_trigger).writeStream.format("parquet")
         .outputMode("append").option("checkpointLocation", target.checkpoint)
         .queryName(f"bronze_{topic}_{uuid.uuid4().hex[:6]}"))
    w = w.trigger(availableNow=True) if drain else w.trigger(processingTime=processing_time)
    return w.start(target.data)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for drained streams to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def stream_to_bronze(spark: SparkSession, log, topic: str, target: BronzeTarget,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the backlog of ``topic`` into ``target`` and return the bronze dataset."""
    await_all([start_bronze_stream(spark, log, topic, target, max_files_per_trigger=max_files_per_trigger)])
    return read_bronze(spark, topic, target)


def read_bronze(spark: SparkSession, topic: str, target: BronzeTarget) -> DataFrame:
    """The committed rows of a bronze dataset (files listed in the sink's metadata log)."""
    return spark.read.schema(BRONZE_SCHEMAS[topic]).parquet(target.data)


def new_generation(root: str) -> str:
    """A new generation folder under ``root``; names sort by creation time."""
    return os.path.join(root, f"gen-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}")


def replay_to_bronze(spark: SparkSession, log, topic: str, root: str) -> tuple[BronzeTarget, DataFrame]:
    """Rebuild ``topic``'s bronze dataset from the earliest offset.

    The replay gets a new generation, so its location and checkpoint are
    both new: no earlier file is kept and no committed batch is skipped.
    """
    target = BronzeTarget.under(new_generation(root), topic)
    return target, stream_to_bronze(spark, log, topic, target)


# Equivalent SQL (DuckDB): bronze datasets as decoded from the whole log.
BRONZE_FLIGHTS_SQL = decoded_topic_sql("flights", BRONZE_SCHEMAS["flights"])
BRONZE_AIRLINES_SQL = decoded_topic_sql("airlines", BRONZE_SCHEMAS["airlines"])
BRONZE_AIRPORTS_SQL = decoded_topic_sql("airports", BRONZE_SCHEMAS["airports"])
