"""Inputs in several files, malformed values, malformed messages and repeated publishing lose or add nothing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tarmac import jobs, workspace
from tarmac.operators import clean, marts, quality
from tarmac.schemas import RAW_AIRLINE_COLUMNS, RAW_FLIGHT_COLUMNS
from tarmac.sources import csv, tables
from tarmac.sources.messages import is_well_formed
from tarmac.sources.topic_log import FileTopicLog
from tarmac.streaming import dedup, quarantine
from tarmac.streaming.bronze import await_all
from tests.oracle import assert_same_rows

# Made-up flight row for the tests.
FLIGHT = dict.fromkeys(RAW_FLIGHT_COLUMNS, "1") | {
    "year": "2015", "airline": "AA", "origin_airport": "JFK", "destination_airport": "LAX", "tail_number": "N1",
    "cancelled": "0", "cancellation_reason": "",
}


def _flights(spark, *changes: dict):
    rows = [tuple((FLIGHT | change)[c] for c in RAW_FLIGHT_COLUMNS) for change in changes]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_FLIGHT_COLUMNS))


@pytest.fixture(scope="module")
def split_tables(spark, sf0001):
    """The raw tables again, each in a folder of several part files."""
    root = workspace.new_run_dir(spark, "split_tables")
    for name in ("flights", "airlines", "airports", "topic_messages"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(tables.table_path(root, name))
    return root


@pytest.mark.parametrize("job", [
    "decode_flight_messages", "bronze_flights_stream", "bronze_airlines_stream", "bronze_to_silver",
    "silver_airline_performance", "streaming_elt", "streaming_airline_performance", "stream_dedup_replayed_messages",
])
def test_log_in_several_files_gives_the_same_rows(spark, sf0001, split_tables, job):
    whole, split = (getattr(jobs, job)(spark, root).collect() for root in (sf0001, split_tables))
    assert len(whole) > 0
    assert_same_rows(split, whole)


@pytest.mark.parametrize("column", ["cancelled", "taxi_in", "arrival_delay", "day_of_week"])
def test_no_consumer_filter_comes_before_the_strict_check(spark, column):
    flights = clean.clean_flights(_flights(spark, {}, {column: "abc"}))
    for consumer in (marts.cancellation_reason_by_airline, marts.approx_delay_quantiles_by_airline):
        with pytest.raises(Exception, match="malformed value in a kept flight row"):
            consumer(flights).collect()


def test_rejected_rows_carry_their_reasons_and_the_rest_loads(spark):
    raw = _flights(spark, {}, {"airline": " "}, {"origin_airport": "10397"}, {"taxi_in": "x"}, {"day": "31", "month": "2"})
    rejected = clean.rejected_flights(raw).select("missing_field", "bad_airport_code", "malformed_value").collect()
    assert sorted(map(tuple, rejected)) == [
        (False, False, True), (False, False, True), (False, True, False), (True, False, False)]
    assert clean.clean_flights(clean.accepted_flights(raw)).count() == 1


def test_unusual_numbers_and_dates_are_judged_like_strict_cleaning(spark):
    good = [{"taxi_in": " +7 "}, {"taxi_in": "2147483647"}, {"taxi_in": "  "}, {"taxi_in": None}, {"day": " 3"},
            {"month": "2", "day": "29", "year": "2016"}, {"month": "12", "day": "31"}, {"day_of_week": "+1"}]
    bad = [{"taxi_in": "1,2"}, {"taxi_in": "2147483648"}, {"taxi_in": "1 2"}, {"taxi_in": "7\n"}, {"taxi_in": "-"},
           {"month": "2", "day": "29", "year": "2015"}, {"month": "4", "day": "31"}, {"month": "0"}, {"day_of_week": " "}]
    assert [row[0] for row in clean._flagged(_flights(spark, *good)).select("malformed_value").collect()] == [False] * len(good)
    assert [row[0] for row in clean._flagged(_flights(spark, *bad)).select("malformed_value").collect()] == [True] * len(bad)
    assert clean.clean_flights(_flights(spark, *good)).collect() == clean.clean_accepted_flights(_flights(spark, *good, *bad)).collect()


def test_exactly_one_json_object_is_well_formed(spark):
    good = ['{"a":"1"}', ' {"a":1} ', '{}', '{"a":{"b":[1]}}']
    bad = ['{"a":"1"} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':'1'}", '[1]', '"a"', '1', '', '{"a":',
           '{"a":1}], [{"b":2}', '{"a":1},"w":{"b":2}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = rows.select(is_well_formed(F.col("t").cast("binary"))).collect()
    assert [row[0] for row in found] == [True] * len(good) + [False] * len(bad)


def test_replay_writes_no_message_again(spark, sf0001):
    run = workspace.new_run_dir(spark, "replay")
    log = FileTopicLog(f"{run}/log")
    sent = jobs.message_flow.topic_messages(*(read(spark, sf0001) for read in (
        tables.raw_flights, tables.raw_airlines, tables.raw_airports))).where("topic = 'flights'")
    for _ in range(2):
        log.publish(sent, {"flights": 3})
        await_all([dedup.start_dedup_stream(spark, log, f"{run}/first", f"{run}/checkpoint")])
        assert spark.read.parquet(f"{run}/first").count() == sent.distinct().count()


def test_quarantine_of_an_empty_log_is_empty(spark):
    assert quarantine.read_quarantine(spark, workspace.new_run_dir(spark, "no_messages")).count() == 0


def test_malformed_csv_line_fails_whatever_is_read(spark):
    path = workspace.new_run_dir(spark, "bad_csv")
    spark.createDataFrame([("iata_code,airline",), ("AA,One,too many",)], "value string").coalesce(1).write.text(path)
    loaded = csv.load_raw_csv(spark, path, RAW_AIRLINE_COLUMNS)
    for read in (loaded.count, loaded.select("iata_code").collect, loaded.collect):
        with pytest.raises(Exception, match="(?i)malformed"):
            read()


def test_late_rows_over_chunks(spark):
    rows = [(1, 1, "2015", "3", "1"), (2, 1, "2015", "1", "30"), (5, 2, "2015", "2", "30"), (9, 2, "2015", "3", "1"),
            (12, 3, "2015", "2", "28"), (13, 3, None, "1", "1")]
    table = spark.createDataFrame(rows, "load_no bigint, delivery_no bigint, year string, month string, day string")
    march = datetime.date(2015, 3, 1)
    want = [(2, 1, datetime.date(2015, 1, 30), march, 30), (12, 3, datetime.date(2015, 2, 28), march, 1)]
    for chunk in (2, 5, 100):
        assert sorted(map(tuple, quality.late_flight_rows(table, chunk).collect())) == want


def test_inbound_delay_by_hand(spark):
    flights = clean.clean_flights(_flights(
        spark, {"scheduled_departure": "0600", "arrival_delay": "20"}, {"scheduled_departure": "0900", "arrival_delay": "0",
        "departure_delay": "15"}, {"scheduled_departure": "1200", "departure_delay": "-2"}, {"tail_number": "N2"}))
    assert [tuple(row) for row in marts.inbound_delay_effect(flights).collect()] == [("AA", 2, 1, 15.0, -2.0)]


def test_inbound_flight_at_a_tie_is_the_latest_to_arrive(spark):
    flights = clean.clean_flights(_flights(
        spark, {"scheduled_departure": "0600", "arrival_delay": "5"}, {"scheduled_departure": "0600", "arrival_delay": None},
        {"scheduled_departure": "0600", "arrival_delay": "-9"}, {"scheduled_departure": "0900", "departure_delay": "7"}))
    assert [tuple(row) for row in marts.inbound_delay_effect(flights).collect()] == [("AA", 1, 1, 7.0, None)]


def test_batch_run_leaves_a_report_and_no_old_copies(spark, sf0001):
    output = workspace.new_run_dir(spark, "batch_output")
    sizes = []
    for _ in range(2):
        jobs.batch_elt(spark, sf0001, output).collect()
        sizes.append(spark.read.parquet(f"{output}/cleaned.db/flights").count())
        assert spark.read.parquet(f"{output}/quality_report").count() == 5
    assert sizes[0] == sizes[1] > 0


def test_publishing_twice_leaves_gold_as_it_is(spark, sf0001):
    output = workspace.new_run_dir(spark, "publish_twice")
    first, second = (jobs.publish_to_gold(spark, sf0001, output).collect() for _ in range(2))
    assert len(first) > 0
    assert_same_rows(second, first)
