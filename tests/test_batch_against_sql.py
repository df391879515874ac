"""Batch jobs compared with their equivalent DuckDB SQL on generated and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from tarmac import jobs
from tarmac.operators import clean, enrich, marts, quality, reports
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("clean_airlines", jobs.cleaned_airlines, clean.CLEAN_AIRLINES_SQL, False),
    ("clean_airports", jobs.cleaned_airports, clean.CLEAN_AIRPORTS_SQL, False),
    ("filter_required_fields", jobs.flights_with_required_fields, clean.FILTER_REQUIRED_FIELDS_SQL, False),
    ("filter_iata_codes", jobs.flights_with_valid_codes, clean.FILTER_IATA_CODES_SQL, False),
    ("clean_flights", jobs.cleaned_flights, clean.CLEAN_FLIGHTS_SQL, False),
    ("clean_flights_lenient", jobs.cleaned_flights_lenient, clean.CLEAN_FLIGHTS_LENIENT_SQL, False),
    ("dedupe_flights", jobs.distinct_raw_flights, clean.DEDUPE_FLIGHTS_SQL, False),
    ("join_airline", jobs.flights_with_airline, enrich.JOIN_AIRLINE_SQL, False),
    ("join_origin_airport", jobs.flights_with_origin_airport, enrich.JOIN_ORIGIN_AIRPORT_SQL, False),
    ("airport_delay_summary", jobs.airport_delay_summary, marts.AIRPORT_DELAY_SUMMARY_SQL, False),
    ("delay_by_month_weekday", jobs.delay_by_month_weekday, marts.DELAY_BY_MONTH_WEEKDAY_SQL, False),
    ("route_delay_summary", jobs.route_delay_summary, marts.ROUTE_DELAY_SUMMARY_SQL, False),
    ("monthly_airline_trend", jobs.monthly_airline_trend, marts.MONTHLY_AIRLINE_TREND_SQL, False),
    ("delay_cause_breakdown", jobs.delay_cause_breakdown, marts.DELAY_CAUSE_BREAKDOWN_SQL, False),
    ("cancellation_reason_by_airline", jobs.cancellation_reason_by_airline,
     marts.CANCELLATION_REASON_BY_AIRLINE_SQL, False),
    ("diversion_summary_by_airline", jobs.diversion_summary_by_airline, marts.DIVERSION_SUMMARY_BY_AIRLINE_SQL, False),
    ("top_airports_by_delay", jobs.top_airports_by_delay, reports.TOP_AIRPORTS_BY_DELAY_SQL, True),
    ("delay_heatmap", jobs.delay_heatmap, reports.DELAY_HEATMAP_SQL, True),
    ("airport_ranking", jobs.airport_ranking, reports.AIRPORT_RANKING_SQL, True),
    ("airline_monthly_rank", jobs.airline_monthly_rank, reports.AIRLINE_MONTHLY_RANK_SQL, False),
    ("raw_row_counts", jobs.raw_row_counts, quality.RAW_ROW_COUNTS_SQL, False),
    ("cleaned_row_counts", jobs.cleaned_row_counts, quality.CLEANED_ROW_COUNTS_SQL, False),
    ("airline_key_violations", jobs.airline_key_violations, quality.AIRLINE_KEY_VIOLATIONS_SQL, False),
    ("airport_key_violations", jobs.airport_key_violations, quality.AIRPORT_KEY_VIOLATIONS_SQL, False),
    ("null_flight_date_check", jobs.null_flight_date_check, quality.NULL_FLIGHT_DATE_CHECK_SQL, False),
    ("non_iata_origin_check", jobs.non_iata_origin_check, quality.NON_IATA_ORIGIN_CHECK_SQL, False),
    ("row_count_metric", jobs.row_count_metric, quality.ROW_COUNT_METRIC_SQL, False),
    ("flight_date_completeness", jobs.flight_date_completeness, quality.FLIGHT_DATE_COMPLETENESS_SQL, False),
    ("iata_rejection_rate", jobs.iata_rejection_rate, quality.IATA_REJECTION_RATE_SQL, False),
    ("departure_delay_completeness", jobs.departure_delay_completeness,
     quality.DEPARTURE_DELAY_COMPLETENESS_SQL, False),
    ("cancelled_without_delay", jobs.cancelled_without_delay, quality.CANCELLED_WITHOUT_DELAY_SQL, False),
    ("numeric_origin_codes", jobs.numeric_origin_codes, quality.NUMERIC_ORIGIN_CODES_SQL, False),
    ("cancellation_reason_counts", jobs.cancellation_reason_counts, quality.CANCELLATION_REASON_COUNTS_SQL, True),
    ("duplicate_flight_rows", jobs.duplicate_flight_rows, quality.DUPLICATE_FLIGHT_ROWS_SQL, False),
    ("unmatched_dimension_codes", jobs.unmatched_dimension_codes, quality.UNMATCHED_DIMENSION_CODES_SQL, False),
    ("late_messages_by_partition", jobs.late_messages_by_partition, quality.LATE_MESSAGES_BY_PARTITION_SQL, False),
]

# Carrier KPI jobs need a carrier lookup with unique codes; the odd table set
# holds one code with two names, where they must fail instead (see test_failures).
CARRIER_CASES = [
    ("airline_performance", jobs.airline_performance, marts.AIRLINE_PERFORMANCE_SQL, False),
    ("top_airlines_by_delay", jobs.top_airlines_by_delay, reports.TOP_AIRLINES_BY_DELAY_SQL, True),
    ("contract_top_airlines", jobs.contract_top_airlines, reports.CONTRACT_TOP_AIRLINES_SQL, True),
    ("airline_ranking", jobs.airline_ranking, reports.AIRLINE_RANKING_SQL, True),
    ("iata_uniqueness", jobs.iata_uniqueness, quality.IATA_UNIQUENESS_SQL, False),
    ("quality_report", jobs.quality_report, quality.QUALITY_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES + CARRIER_CASES, ids=[c[0] for c in CASES + CARRIER_CASES])
def test_generated_tables(spark, sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, sql), ordered)


# Jobs that never cast cleaned flights strictly; on the odd tables they must
# match the equivalent SQL row for row.
RAW_ONLY = {
    "clean_airlines", "clean_airports", "filter_required_fields", "filter_iata_codes",
    "clean_flights_lenient", "dedupe_flights", "raw_row_counts", "airline_key_violations",
    "airport_key_violations", "iata_rejection_rate", "cancelled_without_delay", "numeric_origin_codes",
    "cancellation_reason_counts", "duplicate_flight_rows", "late_messages_by_partition",
}
ODD_CASES = [c for c in CASES if c[0] in RAW_ONLY]
STRICT_CASES = [c for c in CASES + CARRIER_CASES if c[0] not in RAW_ONLY]


@pytest.mark.parametrize("name,job,sql,ordered", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_tables(spark, odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd).collect(), duckdb_rows(odd, sql), ordered)


@pytest.mark.parametrize("name,job,sql,ordered", STRICT_CASES, ids=[c[0] for c in STRICT_CASES])
def test_odd_tables_fail_strict_load(spark, odd, name, job, sql, ordered):
    """The odd flights hold a kept row with a blank weekday, and (for the carrier
    KPIs) a carrier code with two names: strict jobs must fail, never return rows."""
    with pytest.raises(Exception, match="malformed value in a kept flight row|distinct iata_code values"):
        job(spark, odd).collect()
    with pytest.raises(duckdb.Error, match="malformed value in a kept flight row"):
        duckdb_rows(odd, sql)
