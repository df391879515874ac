"""Calendar dates from year, month and day integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_A_DAY = 24 * 60


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when the parts are NULL or do not form a real date.

    The day is checked against the length of its month (``last_day``), so
    ``make_date`` only ever sees valid parts and never raises.
    """
    first = F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    valid = day.between(F.lit(1), F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.make_date(year, month, day))


def clock_minutes(hhmm: Column) -> Column:
    """Minutes since midnight of a clock time written as an HHMM number, 2400 ending the day; NULL for no such time."""
    valid = hhmm.between(0, 2400) & (hhmm % 100 < 60)
    return F.when(valid, F.floor(hhmm / 100) * 60 + hhmm % 100)


def minute_of(date: Column, hhmm: Column) -> Column:
    """Minutes from 1970-01-01 to a clock time on a date."""
    return F.unix_date(date).cast("long") * MINUTES_A_DAY + clock_minutes(hhmm)


def landing_minute(date: Column, departure: Column, arrival: Column) -> Column:
    """When a flight of ``date`` is due to land: the next day if it lands over 12 hours earlier on the clock than it leaves."""
    overnight = clock_minutes(departure) - clock_minutes(arrival) > MINUTES_A_DAY // 2
    return minute_of(date, arrival) + F.when(overnight, MINUTES_A_DAY).otherwise(0)


# Equivalent SQL (DuckDB).

def clock_minutes_sql(hhmm: str) -> str:
    return f"CASE WHEN {hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60 THEN {hhmm} // 100 * 60 + {hhmm} % 100 END"


def minute_of_sql(date: str, hhmm: str) -> str:
    return f"(date_diff('day', DATE '1970-01-01', {date}) * 1440 + {clock_minutes_sql(hhmm)})"


def landing_minute_sql(date: str, departure: str, arrival: str) -> str:
    late = f"({clock_minutes_sql(departure)}) - ({clock_minutes_sql(arrival)}) > 720"
    return f"({minute_of_sql(date, arrival)} + CASE WHEN {late} THEN 1440 ELSE 0 END)"
