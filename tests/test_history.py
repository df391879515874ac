"""The history of the carrier KPI table over deliveries of flights."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac import jobs, workspace
from tarmac.operators import clean, marts
from tarmac.plans import history
from tarmac.sources import tables
from tests.oracle import assert_same_rows, duckdb_rows


def test_history_matches_sql_and_ends_with_the_full_table(spark, sf001):
    got = jobs.airline_performance_history(spark, sf001)
    assert_same_rows(got.collect(), duckdb_rows(sf001, history.AIRLINE_PERFORMANCE_HISTORY_SQL))
    delivered = tables.read_table(spark, sf001, "flight_deliveries")
    last = delivered.agg(F.max("delivery_no")).first()[0]
    whole = marts.airline_performance(clean.clean_flights(delivered), jobs.cleaned_airlines(spark, sf001))
    assert_same_rows(got.where(F.col("delivery_no") == last).drop("delivery_no").collect(), whole.collect())


def test_deliveries_one_by_one_and_again_give_the_same_history(spark, sf0001):
    delivered = tables.read_table(spark, sf0001, "flight_deliveries").where("delivery_no <= 3")
    airlines = jobs.cleaned_airlines(spark, sf0001)
    at_once = history.add_deliveries(spark, workspace.new_run_dir(spark, "history"), delivered, airlines).collect()
    store = workspace.new_run_dir(spark, "history")
    for number in (1, 2, 3, 2):
        rows = history.add_deliveries(spark, store, delivered.where(F.col("delivery_no") == number), airlines)
    assert_same_rows(rows.collect(), at_once)


def test_replaced_delivery_changes_later_tables_and_may_lose_all_flights(spark, sf0001):
    delivered = tables.read_table(spark, sf0001, "flight_deliveries").where("delivery_no <= 2")
    airlines = jobs.cleaned_airlines(spark, sf0001)
    store = workspace.new_run_dir(spark, "history")
    history.add_deliveries(spark, store, delivered, airlines)
    # Made-up correction: every flight of the second delivery lacks its carrier, so cleaning drops them all.
    emptied = delivered.where("delivery_no = 2").withColumn("airline", F.lit(""))
    rows = history.add_deliveries(spark, store, emptied, airlines).collect()
    first = [row[1:] for row in rows if row[0] == 1]
    assert first and sorted(first) == sorted(row[1:] for row in rows if row[0] == 2)
