"""KPI tables (gold) of the batch flow and the message flow, plus breakdowns.

All tables aggregate before they join: flights are reduced to one state row
per group with map-side partial aggregation, and only then is the small
result joined to a lookup for names.  Lookups used for names must have
unique codes; a duplicated code fails the build instead of fanning out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import cleaned_status, kpi_state, kpi_values, message_status
from tarmac.functions.rounding import rounded_pct, rounded_ratio
from tarmac.operators import clean
from tarmac.operators.lookups import DEFAULT_MAX_BROADCAST_ROWS, unique_lookup
from tarmac.schemas import DAY_NAMES, DELAY_CAUSE_COLUMNS

AIRLINE_MEASURES = [
    "total_flights", "cancelled_flights", "cancellation_rate_pct", "operated_flights",
    "avg_arrival_delay_min", "avg_departure_delay_min", "on_time_rate_pct",
]
AIRPORT_MEASURES = [
    ("total_departures", "total_flights"), "avg_departure_delay_min", "avg_arrival_delay_min",
    "cancelled_flights", "cancellation_rate_pct",
]
MONTH_WEEKDAY_MEASURES = [
    "total_flights", "avg_arrival_delay_min", "avg_departure_delay_min", "cancellation_rate_pct",
]
MONTHLY_TREND_MEASURES = ["total_flights", "cancellation_rate_pct", "avg_arrival_delay_min", "on_time_rate_pct"]


def measure_columns(measures, fractional: bool):
    v = kpi_values(fractional)
    out = []
    for m in measures:
        name, src = (m, m) if isinstance(m, str) else m
        out.append(v[src].alias(name))
    return out


def kpi_table(flights: DataFrame, keys: list[str], measures, fractional: bool = False, status=None) -> DataFrame:
    """Group flights by ``keys`` and compute the chosen measures."""
    s = status or (message_status() if fractional else cleaned_status())
    state = flights.groupBy(*keys).agg(*kpi_state(s))
    return state.select(*keys, *measure_columns(measures, fractional))


def day_name(c: Column) -> Column:
    """Weekday name for 1 (Monday) to 7 (Sunday), NULL otherwise."""
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(DAY_NAMES, start=1))):
        expr = F.when(c == F.lit(i), F.lit(name)).otherwise(expr)
    return expr


def airline_performance(flights: DataFrame, airlines: DataFrame,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Per-carrier KPIs of cleaned flights, with the carrier name.

    Codes are grouped as cleaned (trimmed, case kept), so 'aa' and 'AA' are
    separate carriers and 'aa' finds no name.
    """
    names = unique_lookup(
        airlines.select("iata_code", F.col("airline").alias("airline_name")),
        "iata_code", "cleaned airlines", max_broadcast_rows)
    state = flights.groupBy(F.col("airline").alias("iata_code")).agg(*kpi_state(cleaned_status()))
    joined = state.join(names, "iata_code", "left")
    return joined.select("iata_code", "airline_name", *measure_columns(AIRLINE_MEASURES, False))


def airport_delay_summary(flights: DataFrame, airports: DataFrame,
                          max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Per-origin-airport KPIs of cleaned flights, with name, city and state."""
    names = unique_lookup(
        airports.select("iata_code", F.col("airport").alias("airport_name"), "city", "state"),
        "iata_code", "cleaned airports", max_broadcast_rows)
    state = flights.groupBy(F.col("origin_airport").alias("iata_code")).agg(*kpi_state(cleaned_status()))
    joined = state.join(names, "iata_code", "left")
    return joined.select("iata_code", "airport_name", "city", "state", *measure_columns(AIRPORT_MEASURES, False))


def delay_by_month_weekday(flights: DataFrame) -> DataFrame:
    """Delay and cancellation figures per (month, weekday), years pooled.

    Weekdays are taken from the input, not recomputed from the date.
    """
    t = kpi_table(flights, ["month", "day_of_week"], MONTH_WEEKDAY_MEASURES)
    return t.select("month", "day_of_week", day_name(F.col("day_of_week")).alias("day_name"), *MONTH_WEEKDAY_MEASURES)


def silver_airline_performance(silver: DataFrame) -> DataFrame:
    """Per-carrier KPIs of the silver table, by code and joined name as stored."""
    return kpi_table(silver, ["AIRLINE", "AIRLINE_NAME"], AIRLINE_MEASURES, fractional=True)


def silver_airport_delay_summary(silver: DataFrame) -> DataFrame:
    """Per-origin-airport KPIs of the silver table."""
    keys = ["ORIGIN_AIRPORT", "ORIGIN_AIRPORT_NAME", "ORIGIN_CITY", "ORIGIN_STATE"]
    return kpi_table(silver, keys, AIRPORT_MEASURES, fractional=True)


def silver_delay_by_month_weekday(silver: DataFrame) -> DataFrame:
    """Per (MONTH, DAY_OF_WEEK) figures of the silver table, without a day name."""
    return kpi_table(silver, ["MONTH", "DAY_OF_WEEK"], MONTH_WEEKDAY_MEASURES, fractional=True)


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """KPIs per directed (origin, destination) airport pair."""
    return kpi_table(flights, ["origin_airport", "destination_airport"], AIRLINE_MEASURES)


def monthly_airline_trend(flights: DataFrame) -> DataFrame:
    """Monthly volume, cancellation rate, mean arrival delay and on-time rate per carrier."""
    return kpi_table(flights.withColumnRenamed("airline", "iata_code"), ["iata_code", "month"],
                     MONTHLY_TREND_MEASURES)


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Per-carrier minutes of arrival delay by cause, and flights with any cause."""
    any_cause = F.lit(False)
    for c in DELAY_CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
    sums = [F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint")).alias(f"{c}_min")
            for c in DELAY_CAUSE_COLUMNS]
    return flights.groupBy(F.col("airline").alias("iata_code")).agg(
        F.count_if(any_cause).alias("delayed_flights"), *sums)


def cancellation_reason_by_airline(flights: DataFrame) -> DataFrame:
    """Cancelled flights per (carrier, reason) and the reason's share of the carrier's cancellations.

    The carrier total comes from a window over the already aggregated pairs
    (a handful of rows per carrier), not over flights.
    """
    pairs = (flights.where(F.col("cancelled"))
             .groupBy(F.col("airline").alias("iata_code"), "cancellation_reason")
             .agg(F.count(F.lit(1)).alias("cancelled_flights")))
    total = F.sum("cancelled_flights").over(Window.partitionBy("iata_code"))
    return pairs.select("iata_code", "cancellation_reason", "cancelled_flights",
                        rounded_pct(F.col("cancelled_flights"), total).alias("share_pct"))


def inbound_delay_effect(flights: DataFrame) -> DataFrame:
    """Departure delays after late and after punctual inbound flights, per carrier.

    A flight's inbound flight is the same aircraft's last one of the day that was
    scheduled to leave before it; of several at that time, the one that arrived
    latest.  Windows hold the departures of one aircraft on one day, and flights are
    shuffled once for them.
    """
    day = ["tail_number", "flight_date"]
    operated = clean.dedupe_rows(flights.where(
        "NOT cancelled AND tail_number IS NOT NULL AND flight_date IS NOT NULL AND scheduled_departure IS NOT NULL"), *day)
    earlier = Window.partitionBy(*day).orderBy("scheduled_departure").rangeBetween(Window.unboundedPreceding, -1)
    inbound = F.max(F.struct("scheduled_departure", "arrival_delay")).over(earlier)
    linked = operated.select("airline", "departure_delay", inbound.alias("inbound")).where("inbound IS NOT NULL")
    late = F.coalesce(F.col("inbound.arrival_delay") > 0, F.lit(False))

    def mean_delay(condition: Column) -> Column:
        delay = F.when(condition, F.col("departure_delay"))
        return rounded_ratio(F.sum(delay), F.count(delay))

    return linked.groupBy(F.col("airline").alias("iata_code")).agg(
        F.count(F.lit(1)).alias("linked_flights"), F.count_if(late).alias("late_inbound_flights"),
        mean_delay(late).alias("avg_departure_delay_after_late_min"),
        mean_delay(~late).alias("avg_departure_delay_after_on_time_min"))


def diversion_summary_by_airline(flights: DataFrame) -> DataFrame:
    """Per-carrier diversions among operated flights.

    A diverted flight has no arrival delay, so the on-time rule (arrival
    delay NULL or at most 0) counts it as on time; ``diverted_counted_on_time``
    shows how many on-time flights are such diversions.
    """
    operated = ~F.col("cancelled")
    diverted = operated & F.coalesce(F.col("diverted"), F.lit(False))
    return (flights.groupBy(F.col("airline").alias("iata_code"))
            .agg(F.count_if(operated).alias("operated_flights"),
                 F.count_if(diverted).alias("diverted_flights"),
                 F.count_if(diverted & F.col("arrival_delay").isNull()).alias("diverted_counted_on_time"))
            .select("iata_code", "operated_flights", "diverted_flights",
                    rounded_pct(F.col("diverted_flights"), F.col("operated_flights")).alias("diversion_rate_pct"),
                    "diverted_counted_on_time"))


def approx_distinct_tails_by_airline(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per carrier (0 without any)."""
    return flights.groupBy(F.col("airline").alias("iata_code")).agg(
        F.approx_count_distinct("tail_number", rsd).cast("double").alias("tails"))


def approx_delay_quantiles_by_airline(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay of operated flights.

    ``percentile_approx`` keeps a bounded sketch per carrier and merges
    sketches across tasks; with ``accuracy`` a the rank error is at most n/a.
    """
    operated = flights.where(~F.col("cancelled") & F.col("arrival_delay").isNotNull())
    q = F.percentile_approx("arrival_delay", [0.5, 0.9], accuracy)
    return (operated.groupBy(F.col("airline").alias("iata_code"))
            .agg(F.count(F.lit(1)).alias("operated_with_delay"), q.alias("q"))
            .select("iata_code", "operated_with_delay",
                    F.col("q")[0].cast("int").alias("median_arrival_delay"),
                    F.col("q")[1].cast("int").alias("p90_arrival_delay")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).  R(n, c) rounds the exact ratio n / c half away
# from zero to two places using integer arithmetic only.

def _round_sql(n: str, c: str) -> str:
    return f"(CAST(sign({n}) * ((200 * abs({n}) + ({c})) // nullif(2 * ({c}), 0)) AS DOUBLE) / 100)"


def _kpi_select_sql(source: str, keys: list[str], measures, cancelled: str, operated: str,
                    arr: str, dep: str, fractional: bool) -> str:
    if fractional:
        arr_n = f"CAST(round(sum({arr}) FILTER (WHERE {operated}) * 10000) AS HUGEINT)"
        dep_n = f"CAST(round(sum({dep}) FILTER (WHERE {operated}) * 10000) AS HUGEINT)"
        arr_c = f"(count({arr}) FILTER (WHERE {operated}) * 10000)"
        dep_c = f"(count({dep}) FILTER (WHERE {operated}) * 10000)"
    else:
        arr_n = f"CAST(sum({arr}) FILTER (WHERE {operated}) AS HUGEINT)"
        dep_n = f"CAST(sum({dep}) FILTER (WHERE {operated}) AS HUGEINT)"
        arr_c = f"count({arr}) FILTER (WHERE {operated})"
        dep_c = f"count({dep}) FILTER (WHERE {operated})"
    total = "count(*)"
    canc = f"count(*) FILTER (WHERE {cancelled})"
    oper = f"count(*) FILTER (WHERE {operated})"
    ontime = f"count(*) FILTER (WHERE {operated} AND coalesce({arr} <= 0, true))"
    exprs = {
        "total_flights": total,
        "cancelled_flights": canc,
        "operated_flights": oper,
        "cancellation_rate_pct": _round_sql(f"100 * CAST({canc} AS HUGEINT)", total),
        "avg_arrival_delay_min": _round_sql(arr_n, arr_c),
        "avg_departure_delay_min": _round_sql(dep_n, dep_c),
        "on_time_rate_pct": _round_sql(f"100 * CAST({ontime} AS HUGEINT)", oper),
    }
    cols = []
    for m in measures:
        name, src = (m, m) if isinstance(m, str) else m
        cols.append(f"{exprs[src]} AS {name}")
    return f"SELECT {', '.join(keys)}, {', '.join(cols)} FROM ({source}) AS src GROUP BY {', '.join(keys)}"


def cleaned_kpi_sql(keys, measures, source=None) -> str:
    return _kpi_select_sql(source or clean.CLEAN_FLIGHTS_SQL, keys, measures, "cancelled", "NOT cancelled",
                           "arrival_delay", "departure_delay", False)


AIRLINE_PERFORMANCE_SQL = f"""
WITH k AS ({cleaned_kpi_sql(['airline'], AIRLINE_MEASURES)}),
     a AS ({clean.CLEAN_AIRLINES_SQL})
SELECT k.airline AS iata_code, a.airline AS airline_name, {', '.join('k.' + m for m in AIRLINE_MEASURES)}
FROM k LEFT JOIN a ON k.airline = a.iata_code
"""

AIRPORT_DELAY_SUMMARY_SQL = f"""
WITH k AS ({cleaned_kpi_sql(['origin_airport'], AIRPORT_MEASURES)}),
     p AS ({clean.CLEAN_AIRPORTS_SQL})
SELECT k.origin_airport AS iata_code, p.airport AS airport_name, p.city, p.state,
       k.total_departures, k.avg_departure_delay_min, k.avg_arrival_delay_min, k.cancelled_flights,
       k.cancellation_rate_pct
FROM k LEFT JOIN p ON k.origin_airport = p.iata_code
"""

_DAY_NAME_SQL = "CASE day_of_week " + " ".join(
    f"WHEN {i} THEN '{n}'" for i, n in enumerate(DAY_NAMES, start=1)) + " END"

DELAY_BY_MONTH_WEEKDAY_SQL = f"""
SELECT month, day_of_week, {_DAY_NAME_SQL} AS day_name, {', '.join(MONTH_WEEKDAY_MEASURES)}
FROM ({cleaned_kpi_sql(['month', 'day_of_week'], MONTH_WEEKDAY_MEASURES)}) AS k
"""

ROUTE_DELAY_SUMMARY_SQL = cleaned_kpi_sql(["origin_airport", "destination_airport"], AIRLINE_MEASURES)

MONTHLY_AIRLINE_TREND_SQL = (
    f"SELECT airline AS iata_code, month, {', '.join(MONTHLY_TREND_MEASURES)} "
    f"FROM ({cleaned_kpi_sql(['airline', 'month'], MONTHLY_TREND_MEASURES)}) AS k"
)

DELAY_CAUSE_BREAKDOWN_SQL = (
    "SELECT airline AS iata_code, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in DELAY_CAUSE_COLUMNS)
    + ") AS delayed_flights, "
    + ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}_min" for c in DELAY_CAUSE_COLUMNS)
    + f" FROM ({clean.CLEAN_FLIGHTS_SQL}) AS cf GROUP BY airline"
)

CANCELLATION_REASON_BY_AIRLINE_SQL = f"""
WITH p AS (
  SELECT airline AS iata_code, cancellation_reason, count(*) AS cancelled_flights
  FROM ({clean.CLEAN_FLIGHTS_SQL}) AS cf WHERE cancelled GROUP BY ALL)
SELECT iata_code, cancellation_reason, cancelled_flights,
       {_round_sql('100 * CAST(cancelled_flights AS HUGEINT)', 'sum(cancelled_flights) OVER (PARTITION BY iata_code)')} AS share_pct
FROM p
"""


def silver_kpi_sql(silver_sql: str, keys: list[str], measures) -> str:
    """KPI SQL over a silver relation given as SQL text."""
    return _kpi_select_sql(silver_sql, keys, measures, "CANCELLED = 1", "CANCELLED = 0",
                           "ARRIVAL_DELAY", "DEPARTURE_DELAY", True)


def _silver_sql() -> str:
    from tarmac.operators.enrich import SILVER_SQL

    return SILVER_SQL


SILVER_AIRLINE_PERFORMANCE_SQL = silver_kpi_sql(_silver_sql(), ["AIRLINE", "AIRLINE_NAME"], AIRLINE_MEASURES)
SILVER_AIRPORT_DELAY_SUMMARY_SQL = silver_kpi_sql(
    _silver_sql(), ["ORIGIN_AIRPORT", "ORIGIN_AIRPORT_NAME", "ORIGIN_CITY", "ORIGIN_STATE"], AIRPORT_MEASURES)
SILVER_DELAY_BY_MONTH_WEEKDAY_SQL = silver_kpi_sql(_silver_sql(), ["MONTH", "DAY_OF_WEEK"], MONTH_WEEKDAY_MEASURES)

DIVERSION_SUMMARY_BY_AIRLINE_SQL = f"""
SELECT iata_code, operated_flights, diverted_flights,
       {_round_sql('100 * CAST(diverted_flights AS HUGEINT)', 'operated_flights')} AS diversion_rate_pct,
       diverted_counted_on_time
FROM (SELECT airline AS iata_code,
             count(*) FILTER (WHERE NOT cancelled) AS operated_flights,
             count(*) FILTER (WHERE NOT cancelled AND coalesce(diverted, false)) AS diverted_flights,
             count(*) FILTER (WHERE NOT cancelled AND coalesce(diverted, false) AND arrival_delay IS NULL)
               AS diverted_counted_on_time
      FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f GROUP BY airline) AS d
"""
