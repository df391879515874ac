"""End-to-end plans: batch ELT, inventory, maintenance jobs and flow reconciliation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac import jobs, workspace
from tarmac.operators import clean
from tarmac.operators.lookups import KeyViolation
from tarmac.plans import batch_elt, maintenance, message_flow
from tarmac.sources import tables
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("batch_elt", jobs.batch_elt, batch_elt.BATCH_ELT_SQL, False),
    ("table_inventory", jobs.table_inventory, batch_elt.TABLE_INVENTORY_SQL, True),
    ("cleaned_flights_partitioned_write", jobs.cleaned_flights_partitioned_write,
     maintenance.CLEANED_FLIGHTS_PARTITIONED_WRITE_SQL, False),
    ("incremental_gold_merge", jobs.incremental_gold_merge, maintenance.INCREMENTAL_GOLD_MERGE_SQL, False),
    ("flow_reconciliation", jobs.flow_reconciliation, maintenance.FLOW_RECONCILIATION_SQL, False),
    ("publish_topics", jobs.publish_topics, message_flow.PUBLISH_TOPICS_SQL, False),
    ("silver_to_gold", jobs.silver_to_gold, message_flow.SILVER_TO_GOLD_SQL, False),
    ("streaming_elt", jobs.streaming_elt, message_flow.STREAMING_ELT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, sql), ordered)


def _elt(spark, root, warehouse):
    return batch_elt.run_batch_elt(spark, tables.raw_flights(spark, root), tables.raw_airlines(spark, root),
                                   tables.raw_airports(spark, root), warehouse)


def test_batch_elt_rerun_is_identical(spark, sf0001):
    warehouse = workspace.new_run_dir(spark, "elt_rerun")
    first = sorted(_elt(spark, sf0001, warehouse).collect())
    gold_first = sorted(spark.table("gold.airline_performance").collect())
    second = sorted(_elt(spark, sf0001, warehouse).collect())
    assert first == second
    assert sorted(spark.table("gold.airline_performance").collect()) == gold_first


def test_batch_elt_fails_without_replacing_gold(spark, sf0001, odd):
    """The odd tables hold a malformed kept flight row and a carrier code with two names."""
    layers = {"raw": "raw_failure", "cleaned": "cleaned_failure", "gold": "gold_failure"}
    warehouse = workspace.new_run_dir(spark, "elt_failure")
    good = tables.raw_flights(spark, sf0001), tables.raw_airlines(spark, sf0001), tables.raw_airports(spark, sf0001)
    batch_elt.run_batch_elt(spark, *good, warehouse, layers).collect()
    before = sorted(spark.table("gold_failure.airline_performance").collect())
    # Strict cast error in the flights.
    with pytest.raises(Exception):
        batch_elt.run_batch_elt(spark, tables.raw_flights(spark, odd), good[1], good[2], warehouse, layers)
    assert sorted(spark.table("gold_failure.airline_performance").collect()) == before
    # Duplicate carrier code in the lookup.
    with pytest.raises(KeyViolation):
        batch_elt.run_batch_elt(spark, good[0], tables.raw_airlines(spark, odd), good[2], warehouse, layers)
    assert sorted(spark.table("gold_failure.airline_performance").collect()) == before
    # A later good run replaces whatever the failed runs left behind.
    batch_elt.run_batch_elt(spark, *good, warehouse, layers).collect()
    assert sorted(spark.table("gold_failure.airline_performance").collect()) == before
    assert spark.table("cleaned_failure.flights").count() == clean.clean_flights(good[0]).count()


def test_incremental_merge_is_order_free(spark, sf001):
    """Merging the late months first and the early months second gives the same table."""
    store = workspace.new_run_dir(spark, "merge_order")
    flights = jobs.cleaned_flights(spark, sf001)
    late = flights.where(F.col("month") > 6)
    early = flights.where(F.col("month") <= 6)
    v = maintenance.start_carrier_store(late, store)
    v = maintenance.merge_carrier_batch(spark, store, v, early)
    got = maintenance.carrier_table(spark, store, v, jobs.cleaned_airlines(spark, sf001)).collect()
    assert_same_rows(got, jobs.airline_performance(spark, sf001).collect())


def test_partitioned_write_reads_back_as_cleaned_flights(spark, sf0001):
    path = workspace.new_run_dir(spark, "partitioned") + "/flights"
    flights = clean.clean_flights(tables.raw_flights(spark, sf0001))
    maintenance.write_partitioned_by_month(flights, path).collect()
    back = spark.read.parquet(path).select(*flights.columns)
    assert dict(back.dtypes)["year"] == "int" and dict(back.dtypes)["month"] == "int"
    assert back.exceptAll(flights).count() == 0 and flights.exceptAll(back).count() == 0
