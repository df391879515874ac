"""Carrier KPIs under the name that the carrier had on the day of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import cleaned_status, kpi_state, merge_state
from tarmac.operators import clean, marts


def airline_performance_as_named(flights: DataFrame, names: DataFrame) -> DataFrame:
    """Per-carrier KPIs of cleaned flights, one row for each name that a carrier had.

    ``names`` holds iata_code, airline and valid_from: a name lasts until the code's
    next row.  A row without a name says that the name of that time is not known.
    Flights are reduced to one row per carrier and date first, so only these are
    matched with the names.
    """
    daily = flights.groupBy(F.col("airline").alias("iata_code"), "flight_date").agg(*kpi_state(cleaned_status()))
    until = F.lead("valid_from").over(Window.partitionBy("iata_code").orderBy("valid_from"))
    dated = names.select("iata_code", F.col("airline").alias("airline_name"), "valid_from", until.alias("until"))
    named = daily.alias("d").join(dated.alias("n"), F.expr(
        "d.iata_code = n.iata_code AND d.flight_date >= n.valid_from AND (n.until IS NULL OR d.flight_date < n.until)"), "left")
    state = named.groupBy("d.iata_code", "airline_name").agg(
        F.min("flight_date").alias("first_flight_date"), F.max("flight_date").alias("last_flight_date"), *merge_state())
    return state.select("iata_code", "airline_name", "first_flight_date", "last_flight_date",
                        *marts.measure_columns(marts.AIRLINE_MEASURES, False))


# Equivalent SQL (DuckDB).
_NAMED_FLIGHTS_SQL = f"""
SELECT f.*, n.airline AS airline_name
FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f ASOF LEFT JOIN carrier_names AS n
     ON f.airline = n.iata_code AND f.flight_date >= n.valid_from
"""
AIRLINE_PERFORMANCE_AS_NAMED_SQL = f"""
WITH f AS ({_NAMED_FLIGHTS_SQL}),
     k AS ({marts.cleaned_kpi_sql(['airline', 'airline_name'], marts.AIRLINE_MEASURES, 'SELECT * FROM f')}),
     d AS (SELECT airline, airline_name, min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date
           FROM f GROUP BY airline, airline_name)
SELECT k.airline AS iata_code, k.airline_name, d.first_flight_date, d.last_flight_date,
       {', '.join('k.' + m for m in marts.AIRLINE_MEASURES)}
FROM k JOIN d ON k.airline = d.airline AND k.airline_name IS NOT DISTINCT FROM d.airline_name
"""
