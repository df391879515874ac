"""Tables that are replaced together, and deliveries that publish them one after another."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac import jobs, workspace
from tarmac.operators import clean, marts
from tarmac.plans import batch_elt, deliveries, snapshots
from tarmac.sources import tables
from tests.oracle import assert_same_rows, duckdb_rows


def _opened(spark, root):
    return {name: table.first()[0] for name, table in snapshots.open_published(spark, root, ["a", "b"]).items()}


def test_readers_see_all_old_or_all_new_tables(spark):
    root = workspace.new_run_dir(spark, "snapshots")
    with pytest.raises(FileNotFoundError):
        snapshots.open_published(spark, root, ["a"])
    one, two = spark.range(1, 2), spark.range(2, 3)
    snapshots.publish(spark, root, {"a": one, "b": one})
    early_reader = snapshots.open_published(spark, root, ["a", "b"])
    # Made-up failure: the first table is written, the second cannot be computed.
    broken = two.select(F.raise_error(F.lit("broken")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        snapshots.publish(spark, root, {"a": two, "b": broken})
    assert _opened(spark, root) == {"a": 1, "b": 1}
    snapshots.publish(spark, root, {"a": two, "b": two})
    assert _opened(spark, root) == {"a": 2, "b": 2}
    assert [table.first()[0] for table in early_reader.values()] == [1, 1]


def test_refreshed_gold_equals_the_single_tables(spark, sf0001):
    root = workspace.new_run_dir(spark, "gold")
    flights, airlines, airports = (job(spark, sf0001) for job in (jobs.cleaned_flights, jobs.cleaned_airlines, jobs.cleaned_airports))
    batch_elt.refresh_gold(spark, root, flights, airlines, airports)
    gold = snapshots.open_published(spark, root, batch_elt.GOLD_TABLES)
    assert_same_rows(gold["airline_performance"].collect(), marts.airline_performance(flights, airlines).collect())
    assert_same_rows(gold["airport_delay_summary"].collect(), marts.airport_delay_summary(flights, airports).collect())
    assert_same_rows(gold["delay_by_month_weekday"].collect(), marts.delay_by_month_weekday(flights).collect())


def test_deliveries_match_sql_and_a_repeated_one_changes_nothing(spark, sf0001):
    store = workspace.new_run_dir(spark, "deliveries")
    got = jobs.deliveries_to_gold(spark, sf0001, store)
    assert_same_rows(got.collect(), duckdb_rows(sf0001, deliveries.DELIVERIES_TO_GOLD_SQL))
    delivered = tables.read_table(spark, sf0001, "flight_deliveries")
    airlines, airports = jobs.cleaned_airlines(spark, sf0001), jobs.cleaned_airports(spark, sf0001)
    once = marts.airline_performance(clean.clean_flights(clean.accepted_flights(delivered)), airlines).collect()

    def published():
        return snapshots.open_published(spark, f"{store}/gold", ["airline_performance"])["airline_performance"].collect()

    assert_same_rows(published(), once)
    deliveries.take_in(spark, store, 3, delivered.where("delivery_no = 3"), batch_elt.gold_lookups(airlines, airports))
    assert_same_rows(published(), once)
    assert spark.read.parquet(f"{store}/flights").count() == sum(row.total_flights for row in once)


def test_a_malformed_row_is_set_aside_with_its_reason(spark, sf0001):
    delivered = tables.read_table(spark, sf0001, "flight_deliveries").where("delivery_no = 1").limit(50)
    # Made-up fault: distances that are no numbers.
    bad = delivered.limit(5).withColumn("distance", F.lit("far"))
    store = workspace.new_run_dir(spark, "deliveries")
    rows = deliveries.take_in_all(spark, store, delivered.unionByName(bad), jobs.cleaned_airlines(spark, sf0001),
                                  jobs.cleaned_airports(spark, sf0001)).collect()
    assert len(rows) == 1 and rows[0].received_flights == 55 and rows[0].rejected_flights >= 5
    assert rows[0].total_flights == 55 - rows[0].rejected_flights
    assert spark.read.parquet(f"{store}/rejected").where("malformed_value").count() == 5
