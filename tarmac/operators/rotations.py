"""What aircraft do between flights: how lateness passes on along their day, and where they stand on the ground."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import (
    MINUTES_A_DAY, landing_minute, landing_minute_sql, minute_of, minute_of_sql,
)
from tarmac.operators import clean


def delay_chain_sources(flights: DataFrame) -> DataFrame:
    """Chains of late flights, by the airport that the first flight of each chain left from.

    An aircraft's flights of one date follow each other by scheduled departure.  A
    chain is an unbroken run of flights that arrived late; a punctual one, or one
    without an arrival delay, ends it.  Cancelled flights and those without a tail
    number or a scheduled departure are left out, and repeated rows count once.
    """
    flown = clean.dedupe_rows(flights.where("NOT cancelled AND tail_number IS NOT NULL AND scheduled_departure IS NOT NULL"),
                              "tail_number", "flight_date")
    day = ["tail_number", "flight_date"]
    order = Window.partitionBy(*day).orderBy("scheduled_departure", F.desc_nulls_last("arrival_delay"), "origin_airport")
    late = F.coalesce(F.col("arrival_delay") > 0, F.lit(False))
    marked = flown.select(
        *day, "origin_airport", "arrival_delay", late.alias("late"),
        F.count_if(~late).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("chain"),
        F.lag(late, 1, False).over(order).alias("after_late"))
    source = F.struct("origin_airport", F.col("arrival_delay").cast("long").alias("delay"))
    chains = marked.where("late").groupBy(*day, "chain").agg(
        F.max(F.when(~F.col("after_late"), source)).alias("source"),
        F.count(F.lit(1)).alias("flights"), F.sum("arrival_delay").alias("delay"))
    return chains.groupBy(F.col("source.origin_airport").alias("origin_airport")).agg(
        F.count(F.lit(1)).alias("chains"), F.sum("flights").alias("late_flights"),
        F.sum("source.delay").alias("source_delay_min"), F.sum(F.col("delay") - F.col("source.delay")).alias("later_delay_min"),
        F.max("flights").alias("longest_chain"))


def ground_stays(flights: DataFrame) -> DataFrame:
    """Stays of aircraft at airports: iata_code, and the minutes since 1970 when each begins and when it is over.

    An aircraft stays from its landing to its next departure, if that leaves from
    the same airport.  Flights that were cancelled or lack a tail number, a valid
    clock time or a delay are left out, and repeated rows count once.
    """
    leaves = minute_of(F.col("flight_date"), F.col("scheduled_departure")) + F.col("departure_delay")
    lands = landing_minute(*map(F.col, ("flight_date", "scheduled_departure", "scheduled_arrival"))) + F.col("arrival_delay")
    flown = clean.dedupe_rows(flights.where("NOT cancelled AND tail_number IS NOT NULL"), "tail_number").select(
        "tail_number", "origin_airport", "destination_airport", leaves.alias("leaves"), lands.alias("lands")
    ).where("leaves IS NOT NULL AND lands IS NOT NULL")
    departures = flown.groupBy("tail_number", F.col("leaves").alias("minute")).agg(
        F.collect_list("origin_airport").alias("origins"))
    following = F.lead(F.struct("minute", "origins")).over(Window.partitionBy("tail_number").orderBy("minute"))
    departures = departures.withColumn("departure", F.struct("minute", "origins", following.alias("following")))
    events = flown.withColumn("minute", F.col("lands")).unionByName(
        departures.select("tail_number", "minute", "departure"), allowMissingColumns=True)
    # From the last event back, the departure seen last is the next one; at equal minutes it comes before the landing.
    back = Window.partitionBy("tail_number").orderBy(F.desc("minute"), F.col("departure").isNull())
    landed = events.withColumn("next", F.last("departure", ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))).where("lands IS NOT NULL")
    # A flight that lands before it leaves, by local clocks, must not count as its own next flight.
    own = F.col("next.minute") == F.col("leaves")
    alone = own & (F.size("next.origins") == 1)
    over = F.when(alone, F.col("next.following.minute")).otherwise(F.col("next.minute"))
    origins = F.when(alone, F.col("next.following.origins")).otherwise(F.col("next.origins"))
    same = F.size(F.filter(origins, lambda origin: origin == F.col("destination_airport")))
    itself = F.when(own & ~alone & (F.col("origin_airport") == F.col("destination_airport")), 1).otherwise(0)
    return landed.where(same > itself).select(
        F.col("destination_airport").alias("iata_code"), F.col("lands").alias("begins"), over.alias("over")
    ).where("over > begins")


def ground_peaks(stays: DataFrame) -> DataFrame:
    """The most aircraft on the ground at one minute of each date, and the first such minute, for each airport.

    Dates on which a stay begins or ends are listed.  Arrivals and departures are
    added up by minute.  The sum of each earlier date is carried into the next, so
    every date of an airport is counted on its own.  ``stays`` is read several times,
    so store it first.
    """

    def day(minute: str):
        return F.floor(F.col(minute) / MINUTES_A_DAY)

    changes = stays.select("iata_code", F.explode(F.array(
        F.struct(F.col("begins").alias("minute"), F.lit(1).alias("change"), F.lit(True).alias("listed")),
        F.struct((F.col("over") - 1).alias("minute"), F.lit(0).alias("change"), F.lit(True).alias("listed")),
        F.struct(F.col("over").alias("minute"), F.lit(-1).alias("change"), F.lit(False).alias("listed")),
    )).alias("event")).select("iata_code", "event.*")
    minutes = changes.groupBy("iata_code", day("minute").alias("day"), "minute").agg(
        F.sum("change").alias("change"), F.max("listed").alias("listed"))
    days = minutes.groupBy("iata_code", "day").agg(F.sum("change").alias("change"), F.max("listed").alias("listed"))
    earlier = Window.partitionBy("iata_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.coalesce(F.sum("change").over(earlier), F.lit(0))).where("listed").select(
        "iata_code", "day", (F.col("day") * MINUTES_A_DAY).alias("minute"), F.col("carried").alias("change"))
    listed = minutes.join(carried.select("iata_code", "day"), ["iata_code", "day"], "left_semi")
    so_far = Window.partitionBy("iata_code", "day").orderBy("minute")
    counted = listed.select("iata_code", "day", "minute", "change").unionByName(carried).withColumn(
        "aircraft", F.sum("change").over(so_far))
    peaks = counted.groupBy("iata_code", "day").agg(F.max(F.struct("aircraft", -F.col("minute"))).alias("peak"))
    minute = -F.col("peak.col2") % MINUTES_A_DAY
    return peaks.select("iata_code", F.date_from_unix_date(F.col("day").cast("int")).alias("ground_date"),
                        F.col("peak.aircraft").alias("peak_aircraft"),
                        (F.floor(minute / 60) * 100 + minute % 60).cast("int").alias("peak_time"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over fleet_flights.

_FLEET_SQL = f"""
WITH flights AS (SELECT * FROM fleet_flights),
     f AS (SELECT DISTINCT * FROM ({clean.CLEAN_FLIGHTS_SQL}))"""

DELAY_CHAIN_SOURCES_SQL = f"""{_FLEET_SQL},
     o AS (SELECT *, coalesce(arrival_delay > 0, false) AS late,
                  row_number() OVER (PARTITION BY tail_number, flight_date
                                     ORDER BY scheduled_departure, arrival_delay DESC NULLS LAST, origin_airport) AS n
           FROM f WHERE NOT cancelled AND tail_number IS NOT NULL AND scheduled_departure IS NOT NULL),
     c AS (SELECT *, n - row_number() OVER (PARTITION BY tail_number, flight_date ORDER BY n) AS chain FROM o WHERE late),
     s AS (SELECT arg_min(origin_airport, n) AS origin_airport, count(*) AS flights,
                  arg_min(arrival_delay, n) AS source, sum(arrival_delay) AS delay
           FROM c GROUP BY tail_number, flight_date, chain)
SELECT origin_airport, count(*) AS chains, CAST(sum(flights) AS BIGINT) AS late_flights,
       CAST(sum(source) AS BIGINT) AS source_delay_min, CAST(sum(delay - source) AS BIGINT) AS later_delay_min,
       max(flights) AS longest_chain
FROM s GROUP BY origin_airport
"""

AIRCRAFT_ON_GROUND_PEAKS_SQL = f"""{_FLEET_SQL},
     u AS (SELECT row_number() OVER () AS id, tail_number, origin_airport, destination_airport,
                  {minute_of_sql('flight_date', 'scheduled_departure')} + departure_delay AS leaves,
                  {landing_minute_sql('flight_date', 'scheduled_departure', 'scheduled_arrival')} + arrival_delay AS lands
           FROM f WHERE NOT cancelled AND tail_number IS NOT NULL),
     t AS (SELECT * FROM u WHERE leaves IS NOT NULL AND lands IS NOT NULL),
     n AS (SELECT a.id, a.destination_airport, a.lands, b.leaves, b.origin_airport,
                  min(b.leaves) OVER (PARTITION BY a.id) AS next
           FROM t AS a JOIN t AS b ON a.tail_number = b.tail_number AND a.id != b.id AND b.leaves >= a.lands),
     s AS (SELECT DISTINCT id, destination_airport AS iata_code, lands AS begins, next AS over
           FROM n WHERE leaves = next AND origin_airport = destination_airport AND next > lands),
     d AS (SELECT iata_code, begins // 1440 AS day FROM s UNION SELECT iata_code, (over - 1) // 1440 FROM s),
     m AS (SELECT iata_code, day, day * 1440 AS minute FROM d
           UNION SELECT iata_code, begins // 1440, begins FROM s),
     c AS (SELECT m.iata_code, m.day, m.minute, count(s.id) AS aircraft
           FROM m LEFT JOIN s ON s.iata_code = m.iata_code AND m.minute >= s.begins AND m.minute < s.over
           GROUP BY ALL),
     p AS (SELECT iata_code, day, max(aircraft) AS peak FROM c GROUP BY ALL)
SELECT p.iata_code, CAST(DATE '1970-01-01' + CAST(p.day AS INTEGER) AS DATE) AS ground_date, p.peak AS peak_aircraft,
       CAST(min(c.minute) % 1440 // 60 * 100 + min(c.minute) % 60 AS INTEGER) AS peak_time
FROM p JOIN c ON c.iata_code = p.iata_code AND c.day = p.day AND c.aircraft = p.peak
GROUP BY p.iata_code, p.day, p.peak
"""
