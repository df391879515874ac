"""Message flow, streams and ELT plans, compared with equivalent SQL or round trips."""

from __future__ import annotations

import json

import pytest

from tarmac import jobs
from tarmac.operators import enrich, marts
from tarmac.sources import messages
from tarmac.streaming import bronze
from tests.oracle import assert_same_rows, duckdb_rows

SQL_CASES = [
    ("decode_flight_messages", jobs.decode_flight_messages, messages.DECODE_FLIGHT_MESSAGES_SQL),
    ("bronze_flights_stream", jobs.bronze_flights_stream, bronze.BRONZE_FLIGHTS_SQL),
    ("bronze_airlines_stream", jobs.bronze_airlines_stream, bronze.BRONZE_AIRLINES_SQL),
    ("bronze_airports_stream", jobs.bronze_airports_stream, bronze.BRONZE_AIRPORTS_SQL),
    ("bronze_full_replay", jobs.bronze_full_replay, bronze.BRONZE_FLIGHTS_SQL),
    ("bronze_to_silver", jobs.bronze_to_silver, enrich.SILVER_SQL),
    ("drop_incomplete_rows", jobs.drop_incomplete_rows, enrich.COMPLETE_SILVER_SQL),
    ("silver_airline_performance", jobs.silver_airline_performance, marts.SILVER_AIRLINE_PERFORMANCE_SQL),
    ("silver_airport_delay_summary", jobs.silver_airport_delay_summary, marts.SILVER_AIRPORT_DELAY_SUMMARY_SQL),
    ("silver_delay_by_month_weekday", jobs.silver_delay_by_month_weekday, marts.SILVER_DELAY_BY_MONTH_WEEKDAY_SQL),
    ("streaming_airline_performance", jobs.streaming_airline_performance, marts.SILVER_AIRLINE_PERFORMANCE_SQL),
    ("streaming_delay_by_month_weekday", jobs.streaming_delay_by_month_weekday,
     marts.SILVER_DELAY_BY_MONTH_WEEKDAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("tableset", ["sf0.01", "odd"])
def test_against_sql(spark, name, job, sql, tableset):
    from tests.conftest import table_set

    root = table_set(tableset)
    assert_same_rows(job(spark, root).collect(), duckdb_rows(root, sql))


def test_encode_round_trip(spark, sf001):
    """Parsing each message value gives back every non-NULL raw cell; NULL comes back as ''."""
    from tarmac.sources import tables

    raw = tables.raw_flights(spark, sf001)
    enc = jobs.encode_flight_messages(spark, sf001)
    raw_rows = raw.collect()
    enc_rows = enc.collect()
    assert len(raw_rows) == len(enc_rows)
    decoded = sorted(tuple(json.loads(bytes(r.msg_value).decode("utf-8"))[c.upper()] for c in raw.columns)
                     + (bytes(r.msg_key).decode("utf-8"),) for r in enc_rows)
    expected = sorted(tuple("" if v is None else v for v in r) + ("" if r.flight_number is None else r.flight_number,)
                      for r in raw_rows)
    assert decoded == expected


def test_publish_topics_round_trip(spark, sf0001):
    """Published messages decode back to the raw rows; counts equal source rows."""
    from pyspark.sql import functions as F

    from tarmac import workspace
    from tarmac.plans.message_flow import publish_topics
    from tarmac.sources import tables
    from tarmac.sources.topic_log import FileTopicLog

    log = FileTopicLog(workspace.new_run_dir(spark, "publish_test") + "/log")
    f, a, p = (tables.raw_flights(spark, sf0001), tables.raw_airlines(spark, sf0001),
               tables.raw_airports(spark, sf0001))
    counts = {r.topic: r.messages for r in publish_topics(log, f, a, p).collect()}
    assert counts == {"flights": f.count(), "airlines": a.count(), "airports": p.count()}
    back = log.read(spark)
    assert back.count() == sum(counts.values())
    # (topic, partition_no, msg_offset) identifies a message.
    assert back.select("topic", "partition_no", "msg_offset").distinct().count() == back.count()
    assert back.where((F.col("topic") == "flights") & ~F.col("partition_no").between(0, 2)).count() == 0
    airlines_back = sorted(
        tuple(json.loads(bytes(r.msg_value))[c] for c in ("IATA_CODE", "AIRLINE"))
        for r in log.read(spark, "airlines").collect())
    assert airlines_back == sorted(tuple("" if v is None else v for v in r) for r in a.collect())
    # A second publish appends with fresh offsets.
    publish_topics(log, f, a, p).collect()
    again = log.read(spark)
    assert again.count() == 2 * back.count()
    assert again.select("topic", "partition_no", "msg_offset").distinct().count() == again.count()


def test_stream_dedup_matches_brute_force(spark, sf001):
    from tarmac.streaming.dedup import FIRST_COPIES_SQL

    assert_same_rows(jobs.stream_dedup_replayed_messages(spark, sf001).collect(), duckdb_rows(sf001, FIRST_COPIES_SQL))


def test_quarantine_holds_only_malformed(spark, sf001):
    from tarmac.streaming.quarantine import MALFORMED_MESSAGES_SQL

    got = jobs.quarantine_malformed_messages(spark, sf001).collect()
    assert len(got) > 0
    assert_same_rows(got, duckdb_rows(sf001, MALFORMED_MESSAGES_SQL))


def test_publish_fails_on_a_missing_table_before_sending(spark, sf0001, tmp_path):
    import os

    import pytest

    from tarmac import workspace
    from tarmac.plans.message_flow import publish_topics
    from tarmac.sources import tables
    from tarmac.sources.topic_log import FileTopicLog

    log_dir = workspace.new_run_dir(spark, "publish_missing") + "/log"
    with pytest.raises(Exception):
        publish_topics(FileTopicLog(log_dir), tables.raw_flights(spark, sf0001),
                       tables.raw_airlines(spark, str(tmp_path)), tables.raw_airports(spark, sf0001))
    assert not os.path.exists(log_dir)
