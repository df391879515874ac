"""Topic logs: the message-broker side of the message flow.

A log yields the columns of a broker source: ``msg_key``, ``msg_value``,
``topic``, ``partition_no``, ``msg_offset``, ``sent_at``, ``time_kind``.

* :class:`FileTopicLog` keeps messages as Parquet files in a folder.  Batch
  reads and Structured Streaming file-source reads see the same rows;
  publishing appends new files, which a running stream picks up.
* :class:`KafkaTopicLog` reads and writes a Kafka cluster through Spark's
  Kafka connector, which must be on the classpath.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import TOPIC_LOG_SCHEMA


# Upper bound of log files per micro-batch when draining a backlog.
DEFAULT_FILES_PER_BATCH = 1000


def _only_topic(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


@dataclass(frozen=True)
class FileTopicLog:
    """Messages stored as Parquet under ``path``, which may be a glob pattern.

    A stream takes a folder or a pattern, so a log that may be a single file is
    named by a pattern that matches it alone.
    """

    path: str

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        return _only_topic(spark.read.schema(TOPIC_LOG_SCHEMA).parquet(self.path), topic)

    def read_range(self, spark: SparkSession, topic: str, offsets: dict[int, tuple[int, int]]) -> DataFrame:
        """The messages of ``topic`` between the first and last offset given for each partition."""
        wanted = [(F.col("partition_no") == F.lit(number)) & F.col("msg_offset").between(first, last)
                  for number, (first, last) in offsets.items()]
        return self.read(spark, topic).where(reduce(lambda one, other: one | other, wanted, F.lit(False)))

    def stream(self, spark: SparkSession, topic: str | None = None,
               max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> DataFrame:
        """A streaming read from the earliest message; files are taken oldest first.

        Each micro-batch takes at most ``max_files_per_trigger`` files, so a
        large backlog is drained in bounded batches rather than one.
        """
        r = spark.readStream.schema(TOPIC_LOG_SCHEMA).option("latestFirst", "false")
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return _only_topic(r.parquet(self.path), topic)

    def publish(self, messages: DataFrame, partitions: dict[str, int] | None = None) -> None:
        """Append ``(topic, msg_key, msg_value)`` rows as messages.

        Keyed messages go to partition ``pmod(hash(key), n)`` of their topic
        (``partitions`` gives n per topic, default 1).  Offsets continue after
        the largest offset already in the log and are unique and rising within
        each Spark task, so no shuffle or global sort is needed.
        """
        spark = messages.sparkSession
        parts = partitions or {}
        n = F.lit(1)
        for t, k in parts.items():
            n = F.when(F.col("topic") == F.lit(t), F.lit(k)).otherwise(n)
        partition_no = F.when(F.col("msg_key").isNull(), F.lit(0)).otherwise(F.pmod(F.hash("msg_key"), n))
        base = self._next_offset(spark)
        out = messages.select(
            "msg_key", "msg_value", "topic", partition_no.cast("int").alias("partition_no"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("msg_offset"),
            F.current_timestamp().alias("sent_at"), F.lit(0).alias("time_kind"))
        out.write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        try:
            top = self.read(spark).agg(F.max("msg_offset")).first()[0]
        except Exception as exc:  # an empty or missing log starts at offset 0
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return 0
            raise
        return 0 if top is None else int(top) + 1


@dataclass(frozen=True)
class KafkaTopicLog:
    """A Kafka cluster reached through Spark's Kafka connector."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def _normalise(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "topic",
            F.col("partition").alias("partition_no"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("sent_at"), F.col("timestampType").alias("time_kind"))

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        r = spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        r = r.option("subscribe", topic) if topic else r.option("subscribePattern", ".*")
        return self._normalise(r.options(**self.options).option("startingOffsets", "earliest").load())

    def read_range(self, spark: SparkSession, topic: str, offsets: dict[int, tuple[int, int]]) -> DataFrame:
        """The messages of ``topic`` between the first and last offset given for each partition."""
        r = (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers).options(**self.options)
             .option("assign", json.dumps({topic: sorted(offsets)})))
        for option, end, beyond in (("startingOffsets", 0, 0), ("endingOffsets", 1, 1)):
            r = r.option(option, json.dumps({topic: {str(number): pair[end] + beyond for number, pair in offsets.items()}}))
        return self._normalise(r.load())

    def stream(self, spark: SparkSession, topic: str | None = None,
               max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """A streaming read from the earliest offset; ``max_offsets_per_trigger`` bounds each batch.

        Offsets that the cluster no longer holds fail the stream, unless ``options`` sets failOnDataLoss.
        """
        r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
             .option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        r = r.option("subscribe", topic) if topic else r.option("subscribePattern", ".*")
        return self._normalise(r.options(**self.options).load())

    def publish(self, messages: DataFrame, partitions: dict[str, int] | None = None) -> None:
        """Send with acknowledgement by all replicas and up to 3 retries per send."""
        (messages.select(F.col("topic"), F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("kafka.acks", "all").option("kafka.retries", "3").options(**self.options).save())
