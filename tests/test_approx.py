"""Approximate aggregates against exact answers, and the gold contract check."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tarmac import jobs
from tarmac.operators import clean, quality
from tests.oracle import duckdb_rows


def test_distinct_tails_within_five_percent(spark, sf001):
    exact = dict(duckdb_rows(sf001, f"SELECT airline, count(DISTINCT tail_number) FROM ({clean.CLEAN_FLIGHTS_SQL}) f GROUP BY airline"))
    got = {r.iata_code: r.tails for r in jobs.approx_distinct_tails_by_airline(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n, (code, got[code], n)


def test_delay_quantiles_within_one_percent_of_rank(spark, sf001):
    delays = defaultdict(list)
    for code, d in duckdb_rows(sf001, f"SELECT airline, arrival_delay FROM ({clean.CLEAN_FLIGHTS_SQL}) f "
                                      "WHERE NOT cancelled AND arrival_delay IS NOT NULL"):
        delays[code].append(d)
    got = {r.iata_code: r for r in jobs.approx_delay_quantiles_by_airline(spark, sf001).collect()}
    assert set(got) == set(delays)
    for code, values in delays.items():
        values.sort()
        n = len(values)
        assert got[code].operated_with_delay == n
        for q, v in ((0.5, got[code].median_arrival_delay), (0.9, got[code].p90_arrival_delay)):
            target = math.ceil(q * n)
            lo, hi = bisect_left(values, v) + 1, bisect_right(values, v)  # 1-based positions holding v
            slack = max(1, 0.01 * n)
            assert lo <= hi and lo - slack <= target <= hi + slack, (code, q, v, target)


def test_contract_conformance_clean_and_broken(spark, sf001):
    report = {(r.table_name, r.check): r.violations for r in jobs.contract_conformance(spark, sf001).collect()}
    assert len(report) == 12 and all(v == 0 for v in report.values()), report
    perf = jobs.airline_performance(spark, sf001)
    broken = perf.unionByName(perf.limit(1)).withColumn("total_flights", perf["total_flights"].cast("int"))
    report = {(r.table_name, r.check): r.violations for r in quality.contract_conformance(
        {"airline_performance": broken}).collect()}
    assert report[("airline_performance", "grain")] == 1
    assert report[("airline_performance", "columns")] == 1
