"""Ordered reports over the KPI tables: top-k lists, rankings, heatmap data.

Their inputs are KPI tables with one row per carrier, airport or calendar
cell, so they are bounded by dimension sizes, not by flight volume.  Top-k
lists compile to Spark's ``TakeOrderedAndProject`` (a bounded heap per task);
rankings number the whole, dimension-sized table.  NULL placement is always
explicit and the code breaks ties, so every order is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import marts


def _by_delay(column: str, nulls_first: bool, tiebreak: str):
    primary = F.desc_nulls_first(column) if nulls_first else F.desc_nulls_last(column)
    return [primary, F.asc(tiebreak)]


def top_airlines_by_delay(performance: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the worst mean arrival delay; carriers without one last."""
    return (performance.orderBy(*_by_delay("avg_arrival_delay_min", False, "iata_code")).limit(k)
            .select("airline_name", "iata_code", "total_flights", "avg_arrival_delay_min",
                    "on_time_rate_pct", "cancellation_rate_pct"))


def contract_top_airlines(performance: DataFrame, k: int = 10) -> DataFrame:
    """The published consumer query: k carriers by mean arrival delay, NULLs first."""
    return (performance.orderBy(*_by_delay("avg_arrival_delay_min", True, "iata_code")).limit(k)
            .select("airline_name", "avg_arrival_delay_min", "on_time_rate_pct", "cancellation_rate_pct"))


def top_airports_by_delay(summary: DataFrame, k: int = 20) -> DataFrame:
    """The k origin airports with the worst mean departure delay, NULLs first, no volume floor."""
    return (summary.orderBy(*_by_delay("avg_departure_delay_min", True, "iata_code")).limit(k)
            .select("airport_name", "city", "state", "avg_departure_delay_min", "total_departures"))


def delay_heatmap(month_weekday: DataFrame) -> DataFrame:
    """Month x weekday cells in calendar order."""
    return (month_weekday.orderBy("month", "day_of_week")
            .select("month", "day_name", "avg_arrival_delay_min", "cancellation_rate_pct"))


def _ranked(table: DataFrame, column: str, nulls_first: bool) -> DataFrame:
    order = _by_delay(column, nulls_first, "iata_code")
    position = F.row_number().over(Window.orderBy(*order))
    return table.select(position.cast("int").alias("position"), *table.columns).orderBy("position")


def airline_ranking(performance: DataFrame, nulls_first: bool = False) -> DataFrame:
    """The whole carrier KPI table by mean arrival delay, worst first, with its position."""
    return _ranked(performance, "avg_arrival_delay_min", nulls_first)


def airport_ranking(summary: DataFrame) -> DataFrame:
    """The whole airport KPI table by mean departure delay, worst first, NULLs last."""
    return _ranked(summary, "avg_departure_delay_min", False)


def airline_monthly_rank(trend: DataFrame) -> DataFrame:
    """Carriers ranked within each month by mean arrival delay (ties share a rank).

    Carriers without an average rank after all carriers with one.
    """
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("avg_arrival_delay_min"))
    return trend.select("month", "iata_code", "avg_arrival_delay_min",
                        F.rank().over(w).cast("int").alias("delay_rank"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

TOP_AIRLINES_BY_DELAY_SQL = f"""
SELECT airline_name, iata_code, total_flights, avg_arrival_delay_min, on_time_rate_pct, cancellation_rate_pct
FROM ({marts.AIRLINE_PERFORMANCE_SQL}) AS p
ORDER BY avg_arrival_delay_min DESC NULLS LAST, iata_code LIMIT 10
"""

CONTRACT_TOP_AIRLINES_SQL = f"""
SELECT airline_name, avg_arrival_delay_min, on_time_rate_pct, cancellation_rate_pct
FROM ({marts.AIRLINE_PERFORMANCE_SQL}) AS p
ORDER BY avg_arrival_delay_min DESC NULLS FIRST, iata_code LIMIT 10
"""

TOP_AIRPORTS_BY_DELAY_SQL = f"""
SELECT airport_name, city, state, avg_departure_delay_min, total_departures
FROM ({marts.AIRPORT_DELAY_SUMMARY_SQL}) AS s
ORDER BY avg_departure_delay_min DESC NULLS FIRST, iata_code LIMIT 20
"""

DELAY_HEATMAP_SQL = f"""
SELECT month, day_name, avg_arrival_delay_min, cancellation_rate_pct
FROM ({marts.DELAY_BY_MONTH_WEEKDAY_SQL}) AS m ORDER BY month, day_of_week
"""

AIRLINE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_arrival_delay_min DESC NULLS LAST, iata_code) AS INTEGER) AS position, *
FROM ({marts.AIRLINE_PERFORMANCE_SQL}) AS p ORDER BY position
"""

AIRPORT_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_departure_delay_min DESC NULLS LAST, iata_code) AS INTEGER) AS position, *
FROM ({marts.AIRPORT_DELAY_SUMMARY_SQL}) AS s ORDER BY position
"""

AIRLINE_MONTHLY_RANK_SQL = f"""
SELECT month, iata_code, avg_arrival_delay_min,
       CAST(rank() OVER (PARTITION BY month ORDER BY avg_arrival_delay_min DESC NULLS LAST) AS INTEGER) AS delay_rank
FROM ({marts.MONTHLY_AIRLINE_TREND_SQL}) AS t
"""
