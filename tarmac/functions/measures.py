"""Shared flight KPI measures.

Every KPI table is built in two steps.  :func:`kpi_state` aggregates flights
into additive state columns (counts and exact sums), which Spark computes
partially on each map task before the shuffle, so a hub airport or a large
carrier never lands whole in one task.  :func:`kpi_values` turns that state
into rates and means.  Because the state is additive it can also be merged
across batches (:func:`merge_state`), which incremental and streaming builds
rely on.

Definitions: a flight counts in the total whatever its status; cancelled and
operated flights are counted with the caller's predicates (a NULL status
counts in the total only); mean delays use the non-NULL delays of operated
flights, early flights counting as negative; a flight is on time when it
operated and its arrival delay is NULL or at most 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.rounding import FRACTION_SUM_TYPE, INT_SUM_TYPE, rounded_pct, rounded_ratio


@dataclass(frozen=True)
class FlightStatus:
    """How to read status and delays from a flight table."""

    cancelled: Column
    operated: Column
    arrival_delay: Column
    departure_delay: Column
    fractional_delays: bool = False


def cleaned_status() -> FlightStatus:
    """Cleaned flights: boolean ``cancelled``, integer delays."""
    return FlightStatus(
        cancelled=F.col("cancelled"),
        operated=~F.col("cancelled"),
        arrival_delay=F.col("arrival_delay"),
        departure_delay=F.col("departure_delay"),
    )


def message_status() -> FlightStatus:
    """Silver flights: ``CANCELLED`` is 1 or 0, delays are doubles."""
    return FlightStatus(
        cancelled=F.col("CANCELLED") == F.lit(1),
        operated=F.col("CANCELLED") == F.lit(0),
        arrival_delay=F.col("ARRIVAL_DELAY"),
        departure_delay=F.col("DEPARTURE_DELAY"),
        fractional_delays=True,
    )


STATE_COLUMNS = [
    "total_flights", "cancelled_flights", "operated_flights",
    "arr_delay_sum", "arr_delay_n", "dep_delay_sum", "dep_delay_n", "on_time_flights",
]


def _delay_sum(s: FlightStatus, delay: Column) -> Column:
    v = F.when(s.operated, delay)
    if s.fractional_delays:
        # Delays are exact decimal text; sum them as decimals, never as doubles.
        v = v.cast(FRACTION_SUM_TYPE)
    return F.sum(v)


def kpi_state(s: FlightStatus) -> list[Column]:
    """Aggregate expressions producing the additive KPI state."""
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(s.cancelled).alias("cancelled_flights"),
        F.count_if(s.operated).alias("operated_flights"),
        _delay_sum(s, s.arrival_delay).alias("arr_delay_sum"),
        F.count(F.when(s.operated, s.arrival_delay)).alias("arr_delay_n"),
        _delay_sum(s, s.departure_delay).alias("dep_delay_sum"),
        F.count(F.when(s.operated, s.departure_delay)).alias("dep_delay_n"),
        F.count_if(s.operated & F.coalesce(s.arrival_delay <= F.lit(0), F.lit(True))).alias("on_time_flights"),
    ]


def merge_state() -> list[Column]:
    """Aggregate expressions that add up KPI state rows of the same group."""
    return [F.sum(c).alias(c) for c in STATE_COLUMNS]


def kpi_values(fractional_delays: bool = False) -> dict[str, Column]:
    """Rates and means computed from the state columns."""
    num_type = FRACTION_SUM_TYPE if fractional_delays else INT_SUM_TYPE
    return {
        "total_flights": F.col("total_flights"),
        "cancelled_flights": F.col("cancelled_flights"),
        "operated_flights": F.col("operated_flights"),
        "cancellation_rate_pct": rounded_pct(F.col("cancelled_flights"), F.col("total_flights")),
        "avg_arrival_delay_min": rounded_ratio(F.col("arr_delay_sum"), F.col("arr_delay_n"), numerator_type=num_type),
        "avg_departure_delay_min": rounded_ratio(F.col("dep_delay_sum"), F.col("dep_delay_n"), numerator_type=num_type),
        "on_time_rate_pct": rounded_pct(F.col("on_time_flights"), F.col("operated_flights")),
    }
