"""Risk of a late arrival, from what is known before departure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each level refines the one before it.
LEVELS = ("airline", "departure_hour", "origin_airport", "destination_airport")
#: A group's own share of late flights weighs as much as the coarser level's at this many flights.
PRIOR_FLIGHTS = 200


def late_rates(flights: DataFrame) -> DataFrame:
    """Flights and late flights of every group of each level, and of all flights together.

    ``level`` is the number of columns of :data:`LEVELS` that define a group.
    One pass with partial aggregation; the result has at most a few rows for each
    route, carrier and hour.
    """
    counted = _with_outcome(flights).rollup(*LEVELS).agg(
        F.grouping_id().alias("unset"), F.count(F.lit(1)).alias("flights"), F.count_if("late").alias("late_flights"))
    return counted.withColumn("level", len(LEVELS) - F.bit_count("unset")).drop("unset")


def late_risk(flights: DataFrame, rates: DataFrame) -> DataFrame:
    """Each flight with the probability that it arrives late.

    The estimate starts from the share of late flights among all flights and moves
    towards the share of the flight's carrier, then of the carrier's departures at
    that hour, from that airport and on that route, each by as much as its number
    of flights supports.  A group that ``rates`` does not hold leaves the estimate as
    it is.  Without any flights in ``rates`` it is one half.
    """
    overall = rates.where("level = 0").agg(F.sum("flights"), F.sum("late_flights")).first()
    probability = F.lit(((overall[1] or 0) + 0.5) / ((overall[0] or 0) + 1))
    scored = _with_outcome(flights)
    for depth in range(1, len(LEVELS) + 1):
        keys = list(LEVELS[:depth])
        known = rates.where(F.col("level") == depth).select(
            *keys, F.col("flights").alias(f"flights_{depth}"), F.col("late_flights").alias(f"late_{depth}"))
        scored = scored.join(known, keys, "left")
        n, late = (F.coalesce(f"{name}_{depth}", F.lit(0)) for name in ("flights", "late"))
        probability = (late + PRIOR_FLIGHTS * probability) / (n + PRIOR_FLIGHTS)
    return scored.select("airline", "origin_airport", "destination_airport", "flight_date", "scheduled_departure",
                         "late", probability.alias("late_probability"))


def _with_outcome(flights: DataFrame) -> DataFrame:
    """Flights with ``late``, false without an arrival delay, and the scheduled hour, -1 if unknown."""
    hour = F.coalesce(F.floor(F.col("scheduled_departure") / 100).cast("int"), F.lit(-1))
    return flights.withColumns({"late": F.coalesce(F.col("arrival_delay") > 0, F.lit(False)), "departure_hour": hour})
