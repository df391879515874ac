"""Streams resumed from their checkpoints count every message once, replays included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.operators import marts
from tarmac.plans.message_flow import silver_from_bronze, topic_messages
from tarmac.schemas import BRONZE_SCHEMAS
from tarmac.sources import tables
from tarmac.sources.messages import decode_messages, encode_messages
from tarmac.sources.topic_log import FileTopicLog
from tarmac.streaming import dedup, kpis
from tarmac.streaming.bronze import await_all
from tests.oracle import assert_same_rows


def _growing_log(spark, root):
    """A log published in two parts; the second part also re-sends the first part's flights."""
    run = workspace.new_run_dir(spark, "resume_test")
    log = FileTopicLog(f"{run}/log")
    flights, airlines, airports = (tables.raw_flights(spark, root), tables.raw_airlines(spark, root),
                                   tables.raw_airports(spark, root))
    early = flights.where(F.col("month").isin("1", "2", "3"))
    late = flights.where(~F.coalesce(F.col("month").isin("1", "2", "3"), F.lit(False)))
    log.publish(topic_messages(early, airlines, airports), {"flights": 3})

    def second_part():
        resend = encode_messages(early.unionByName(late), "flight_number").withColumn("topic", F.lit("flights"))
        log.publish(resend.select("topic", "msg_key", "msg_value"), {"flights": 3})

    return run, log, second_part


def _silver_kpis(spark, log, table):
    bronze = {t: decode_messages(log.read(spark, t), s) for t, s in BRONZE_SCHEMAS.items()}
    silver = silver_from_bronze(bronze)
    return {"airline_performance": marts.silver_airline_performance,
            "delay_by_month_weekday": marts.silver_delay_by_month_weekday}[table](silver)


def test_kpi_stream_resumes_without_double_counting(spark, sf0001):
    run, log, second_part = _growing_log(spark, sf0001)
    airlines = decode_messages(log.read(spark, "airlines"), BRONZE_SCHEMAS["airlines"])
    airports = decode_messages(log.read(spark, "airports"), BRONZE_SCHEMAS["airports"])
    for table in ("airline_performance", "delay_by_month_weekday"):
        out, ck = f"{run}/{table}", f"{run}/{table}_checkpoint"
        await_all([kpis.start_streaming_kpis(spark, log, airlines, airports, table, out, ck)])
        if table == "airline_performance":
            second_part()
        await_all([kpis.start_streaming_kpis(spark, log, airlines, airports, table, out, ck)])
        assert_same_rows(kpis.read_streaming_kpis(spark, out).collect(), _silver_kpis(spark, log, table).collect())


def test_dedup_stream_resumes_without_reemitting(spark, sf0001):
    run, log, second_part = _growing_log(spark, sf0001)
    out, ck = f"{run}/first", f"{run}/first_checkpoint"
    await_all([dedup.start_dedup_stream(spark, log, out, ck)])
    second_part()
    await_all([dedup.start_dedup_stream(spark, log, out, ck)])
    got = dedup.read_first_copies(spark, out)
    want = dedup.first_copies_batch(log.read(spark, "flights"))
    assert_same_rows(got.collect(), want.collect())
    # Re-sent copies come later, so every first copy is from the first publish.
    assert got.count() == encode_messages(tables.raw_flights(spark, sf0001), "flight_number").distinct().count()


class _RecordingLog(FileTopicLog):
    ranges: list = []

    def read_range(self, spark, topic, offsets):
        self.ranges.append(offsets)
        return super().read_range(spark, topic, offsets)


def test_dedup_reads_only_the_new_part_of_the_log(spark, monkeypatch):
    run = workspace.new_run_dir(spark, "dedup_ranges")
    monkeypatch.setattr(dedup, "_stored", None)  # what was written before must not be read
    log = _RecordingLog(f"{run}/log")
    for start in (0, 100, 0):  # the third part sends the first one again
        texts = spark.range(start, start + 100, numPartitions=1).select(
            F.lit("flights").alias("topic"), F.lit(b"1").alias("msg_key"), F.col("id").cast("string").cast("binary").alias("msg_value"))
        log.publish(texts)
        await_all([dedup.start_dedup_stream(spark, log, f"{run}/first", f"{run}/checkpoint")])
    assert [{number: last - first for number, (first, last) in ranges.items()} for ranges in log.ranges if ranges] == [{0: 99}, {0: 99}]
    assert spark.read.parquet(f"{run}/first").groupBy("batch_id").count().orderBy("batch_id").select("count").collect() == [(100,), (100,)]
