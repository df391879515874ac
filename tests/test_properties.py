"""Properties: exact rounding, partition independence, additive group totals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.functions.rounding import rounded_pct, rounded_ratio
from tarmac.operators import marts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**9)), min_size=1, max_size=300))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, c long")
    got = df.select("n", "c", rounded_ratio(F.col("n"), F.col("c")).alias("r"),
                    rounded_pct(F.col("n"), F.col("c")).alias("p")).collect()
    for row in got:
        if row.c == 0:
            assert row.r is None and row.p is None
            continue
        exact = (Decimal(row.n) / Decimal(row.c))
        want = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        want_pct = float((Decimal(100 * row.n) / Decimal(row.c)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert row.r == want and row.p == want_pct, row


def test_ties_round_away_from_zero(spark):
    rows = spark.createDataFrame([(201, 200), (-201, 200), (1, 8), (-1, 8), (5, 1000)], "n long, c long")
    got = [r.r for r in rows.select(rounded_ratio(F.col("n"), F.col("c")).alias("r")).collect()]
    assert got == [1.01, -1.01, 0.13, -0.13, 0.01]


def test_results_ignore_partitioning(spark, sf001):
    flights = jobs.cleaned_flights(spark, sf001).cache()
    a = sorted(marts.delay_by_month_weekday(flights).collect())
    b = sorted(marts.delay_by_month_weekday(flights.repartition(3, "airline")).collect())
    c = sorted(marts.delay_by_month_weekday(flights.coalesce(1)).collect())
    flights.unpersist()
    assert a == b == c


def test_group_totals_add_up(spark, sf001):
    n = jobs.cleaned_flights(spark, sf001).count()
    perf = jobs.airline_performance(spark, sf001)
    totals = perf.agg(F.sum("total_flights"), F.sum("cancelled_flights"), F.sum("operated_flights")).first()
    assert totals[0] == n and totals[1] + totals[2] <= n
    assert jobs.airport_delay_summary(spark, sf001).agg(F.sum("total_departures")).first()[0] == n
    assert jobs.route_delay_summary(spark, sf001).agg(F.sum("total_flights")).first()[0] == n


def test_late_messages_same_for_any_chunk_size(spark, sf001):
    """The chunked prefix maximum must not depend on how offsets are cut into chunks."""
    from tarmac.operators import quality
    from tarmac.sources import tables
    from tests.oracle import assert_same_rows, duckdb_rows

    log = tables.read_table(spark, sf001, "topic_messages")
    want = duckdb_rows(sf001, quality.LATE_MESSAGES_BY_PARTITION_SQL)
    for chunk in (1, 7, 100, 1 << 20):
        assert_same_rows(quality.late_messages_by_partition(log, chunk_size=chunk).collect(), want)


def test_single_pass_quality_report_equals_composed_report(spark, sf001):
    from tarmac.operators import quality
    from tarmac.sources import tables

    flights = jobs.cleaned_flights(spark, sf001)
    composed = quality.quality_report(flights, jobs.airline_performance(spark, sf001), tables.raw_flights(spark, sf001))
    single = quality.quality_report_single_pass(flights, jobs.cleaned_airlines(spark, sf001),
                                                tables.raw_flights(spark, sf001))
    assert sorted(composed.collect()) == sorted(single.collect())
