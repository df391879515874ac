"""Connections between flights of one carrier, and how many of them delays and cancellations break."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import landing_minute, landing_minute_sql, minute_of, minute_of_sql
from tarmac.functions.rounding import rounded_pct
from tarmac.operators import clean

#: Minutes between landing and the next departure that make a connection; delays must leave the shortest.
SHORTEST, LONGEST = 30, 240


def broken_connections(flights: DataFrame) -> DataFrame:
    """Connections that the timetable offers at each airport, and those that were missed.

    Two flights of a carrier connect if the second leaves from where the first
    lands, ``SHORTEST`` to ``LONGEST`` minutes later by plan, and does not return to
    its origin.  The connection holds if both operated and their delays leave the
    shortest time.  Repeated rows count once; flights without valid clock times are
    left out.

    Departures are looked up by spans of ``LONGEST`` minutes, so arrivals meet only
    those of the same hours, however long the timetable is.
    """
    leaves = minute_of(F.col("flight_date"), F.col("scheduled_departure"))
    lands = landing_minute(*map(F.col, ("flight_date", "scheduled_departure", "scheduled_arrival")))
    operated = F.coalesce(~F.col("cancelled"), F.lit(False))
    timed = flights.dropDuplicates().select(
        "airline", "origin_airport", "destination_airport", leaves.alias("leaves"), lands.alias("lands"),
        F.when(operated, F.col("departure_delay")).alias("departure_delay"),
        F.when(operated, F.col("arrival_delay")).alias("arrival_delay"),
    ).where("leaves IS NOT NULL AND lands IS NOT NULL")
    first, last = (F.floor((F.col("lands") + minutes) / LONGEST) for minutes in (SHORTEST, LONGEST))
    arrivals = timed.select(
        "airline", F.col("destination_airport").alias("iata_code"), F.col("origin_airport").alias("from_airport"), "lands",
        (F.col("lands") + F.col("arrival_delay")).alias("landed"), F.explode(F.sequence(first, last)).alias("span"))
    departures = timed.select(
        "airline", F.col("origin_airport").alias("iata_code"), F.col("destination_airport").alias("to_airport"), "leaves",
        (F.col("leaves") + F.col("departure_delay")).alias("left"), F.floor(F.col("leaves") / LONGEST).alias("span"))
    pairs = arrivals.join(departures, ["airline", "iata_code", "span"]).where(
        (F.col("leaves") - F.col("lands")).between(SHORTEST, LONGEST) & (F.col("from_airport") != F.col("to_airport")))
    held = F.coalesce(F.col("left") - F.col("landed") >= SHORTEST, F.lit(False))
    counts = pairs.groupBy("iata_code").agg(F.count(F.lit(1)).alias("connections"), F.count_if(~held).alias("broken_connections"))
    return counts.withColumn("broken_rate_pct", rounded_pct(F.col("broken_connections"), F.col("connections")))


# Equivalent SQL (DuckDB) over fleet_flights.
BROKEN_CONNECTIONS_SQL = f"""
WITH flights AS (SELECT * FROM fleet_flights),
     f AS (SELECT *, {minute_of_sql('flight_date', 'scheduled_departure')} AS leaves,
                  {landing_minute_sql('flight_date', 'scheduled_departure', 'scheduled_arrival')} AS lands
           FROM (SELECT DISTINCT * FROM ({clean.CLEAN_FLIGHTS_SQL}))),
     p AS (SELECT b.origin_airport AS iata_code, coalesce(NOT a.cancelled AND NOT b.cancelled
                  AND a.lands + a.arrival_delay + 30 <= b.leaves + b.departure_delay, false) AS held
           FROM f AS a JOIN f AS b ON a.airline = b.airline AND a.destination_airport = b.origin_airport
                AND b.destination_airport != a.origin_airport AND b.leaves BETWEEN a.lands + 30 AND a.lands + 240)
SELECT iata_code, count(*) AS connections, count(*) FILTER (WHERE NOT held) AS broken_connections,
       CAST(round(CAST(100 * count(*) FILTER (WHERE NOT held) AS DECIMAL(20, 0)) / count(*), 2) AS DOUBLE) AS broken_rate_pct
FROM p GROUP BY iata_code
"""
