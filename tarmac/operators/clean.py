"""Cleaning of the raw carrier, airport and flight rows.

Raw tables are all text.  Cleaning keeps rows with the required fields,
normalises codes, turns blanks into NULL and types every column.  Casting is
strict by default: a malformed number or an impossible date in a kept row
fails the Spark job, so a bad load never produces a silently thinner table.
``strict=False`` gives the lenient variant that turns such values into NULL.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views of
the raw tables; the test suite compares the Spark operators with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import date_from_parts
from tarmac.functions.numbers import parse_double_strict, parse_int
from tarmac.functions.text import blank_to_null, is_airport_code, is_blank, trimmed
from tarmac.schemas import (
    CLEAN_FLAG_COLUMNS,
    CLEAN_TEXT_COLUMNS,
    RAW_FLIGHT_COLUMNS,
    REQUIRED_FLIGHT_COLUMNS,
)

AIRPORT_CODE_COLUMNS = ("origin_airport", "destination_airport")


def required_fields_present(columns=REQUIRED_FLIGHT_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_blank(c)
    return cond


def airport_codes_valid(columns=AIRPORT_CODE_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(is_airport_code(c), F.lit(False))
    return cond


def filter_required_fields(raw: DataFrame, columns=REQUIRED_FLIGHT_COLUMNS) -> DataFrame:
    """Rows whose required fields are all non-NULL and non-blank, unchanged."""
    return raw.where(required_fields_present(columns))


def filter_iata_codes(raw: DataFrame, columns=AIRPORT_CODE_COLUMNS) -> DataFrame:
    """Rows whose airport codes are three letters after trim and upper-case."""
    return raw.where(airport_codes_valid(columns))


def clean_airlines(raw: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs with a two-character trimmed code.

    Codes are upper-cased, names trimmed.  Two names for one code both stay;
    key checks are a separate step (``operators.quality.key_violations``).
    """
    return (
        raw.where(F.length(trimmed("iata_code")) == 2)
        .select(F.upper(trimmed("iata_code")).alias("iata_code"), trimmed("airline").alias("airline"))
        .distinct()
    )


def clean_airports(raw: DataFrame) -> DataFrame:
    """Airports with a code and both coordinates; text normalised, coordinates typed.

    Non-numeric coordinate text in a kept row fails the job.
    """
    keep = ~is_blank("iata_code") & ~is_blank("latitude") & ~is_blank("longitude")
    return raw.where(keep).select(
        F.upper(trimmed("iata_code")).alias("iata_code"),
        trimmed("airport").alias("airport"),
        trimmed("city").alias("city"),
        F.upper(trimmed("state")).alias("state"),
        F.upper(trimmed("country")).alias("country"),
        parse_double_strict("latitude").alias("latitude"),
        parse_double_strict("longitude").alias("longitude"),
    )


def clean_flights(raw: DataFrame, strict: bool = True, carried: Sequence[str] = ()) -> DataFrame:
    """Typed flights: required fields present, valid airport codes, no dedup.

    Text columns are trimmed (airport codes also upper-cased, blanks to NULL
    for tail number and cancellation reason); flags are true for 1; all
    other columns are integers (clock times stay HHMM numbers); a
    ``flight_date`` is built from year, month and day.

    In strict mode every value of every kept row is validated, so the job
    fails on a malformed number, a blank weekday or an impossible date even
    when a downstream query reads only a few columns (a check inside the
    projection would be pruned with the unused columns).  The values are
    parsed once, inside a generator (``inline``) that checks each row before it
    emits it, so no filter of a consumer can come before the check.  Rows dropped
    by the two filters are never validated.  ``carried`` names further columns of
    ``raw`` that pass through unchanged, after the others.
    """
    keep = required_fields_present() & airport_codes_valid()
    kept = raw.where(keep)
    numeric = [c for c in RAW_FLIGHT_COLUMNS if c not in CLEAN_TEXT_COLUMNS]
    parsed: list[Column] = []
    for c in RAW_FLIGHT_COLUMNS:
        if c == "airline":
            e = trimmed(c)
        elif c in AIRPORT_CODE_COLUMNS:
            e = F.upper(trimmed(c))
        elif c in ("tail_number", "cancellation_reason"):
            e = blank_to_null(c)
        else:
            e = parse_int(c)
        parsed.append(e.alias(c))
    parsed += [F.col(c) for c in carried]
    flags = [(F.col(c) == F.lit(1)).alias(c) if c in CLEAN_FLAG_COLUMNS else F.col(c) for c in RAW_FLIGHT_COLUMNS]
    date = date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("flight_date")
    if not strict:
        return kept.select(*parsed).select(*flags, date, *carried)
    raw_text = [F.col(c).alias(f"raw_{c}") for c in numeric]
    values = F.transform(F.array(F.struct(*parsed, *raw_text)), lambda row: _checked(row, numeric))
    return kept.select(F.inline(values)).select(*flags, date, *carried)


def _checked(row: Column, numeric: list[str]) -> Column:
    """``row`` itself, or an error that names the first value in it that could not be converted."""
    problems = [F.when(malformed_value(row[c], row[f"raw_{c}"], c), F.concat(
        F.lit(f"{c}='"), F.coalesce(row[f"raw_{c}"], F.lit("NULL")), F.lit("'"))) for c in numeric]
    parts = [row[c] for c in ("year", "month", "day")]
    problems.append(F.when(impossible_date(*parts), F.concat(F.lit("impossible date "), F.concat_ws("-", *parts))))
    problem = F.coalesce(*problems)
    message = F.concat(F.lit("malformed value in a kept flight row: "), problem)
    return F.when(problem.isNotNull(), F.raise_error(message)).otherwise(row)


def malformed_value(value: Column, raw: Column, name: str) -> Column:
    """Whether ``raw`` holds text that gave no ``value``; a weekday must not be blank either."""
    return value.isNull() & (F.lit(True) if name == "day_of_week" else ~is_blank(raw))


def impossible_date(year: Column, month: Column, day: Column) -> Column:
    present = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return present & date_from_parts(year, month, day).isNull()


def rejected_flights(raw: DataFrame) -> DataFrame:
    """Raw flight rows that cleaning drops or would fail on, with a flag for each reason.

    ``missing_field`` and ``bad_airport_code`` rows are dropped by cleaning;
    ``malformed_value`` rows would fail it if they were kept.  The flags are judged
    independently.  Strict cleaning never fails on the rows left over.
    """
    return _flagged(raw).where("missing_field OR bad_airport_code OR malformed_value")


def accepted_flights(raw: DataFrame) -> DataFrame:
    """The raw flight rows that :func:`rejected_flights` leaves over."""
    accepted = _flagged(raw).where("NOT (missing_field OR bad_airport_code OR malformed_value)")
    return accepted.select(*RAW_FLIGHT_COLUMNS)


def clean_accepted_flights(raw: DataFrame) -> DataFrame:
    """Typed flights from the rows that :func:`rejected_flights` leaves over.

    These hold no malformed value, so strict cleaning would check each value a second time for the same result.
    """
    return clean_flights(accepted_flights(raw), strict=False)


# The numbers of a flight row, joined by commas, when nothing is unusual about them: a date that every year has, a
# weekday, and integers of up to nine digits or blanks.  Possessive quantifiers (*+) keep the match linear.
_USUAL_DATE = (r"[1-9][0-9]{3},(?:(?:0?[1-9]|1[0-2]),(?:0?[1-9]|1[0-9]|2[0-8])"
               r"|(?:0?[13-9]|1[0-2]),(?:29|30)|(?:0?[13578]|1[02]),31)")
_USUAL_NUMBERS = rf"\A{_USUAL_DATE},[0-9](?:, *+(?:[+-]?[0-9]{{1,9}}+ *+)?+){{%d}}\z"


def _holds_malformed_value() -> Column:
    """Whether a raw row holds a value that cleaning could not convert.

    One pattern passes usual rows at once.  Only the others have each value
    parsed, in a loop over the values, which keeps the generated code short.
    """
    date = ["year", "month", "day"]
    others = [c for c in RAW_FLIGHT_COLUMNS if c not in (*CLEAN_TEXT_COLUMNS, *date, "day_of_week")]
    texts = [F.coalesce(F.col(c), F.lit("")) for c in (*date, "day_of_week", *others)]
    usual = F.concat_ws(",", *texts).rlike(_USUAL_NUMBERS % len(others))
    malformed = F.exists(F.array(*texts), lambda text: ~is_blank(text) & parse_int(text).isNull())
    no_date = F.exists(F.array(F.struct(*(parse_int(c).alias(c) for c in date))),
                       lambda parts: impossible_date(*(parts[c] for c in date)))
    return F.when(usual, F.lit(False)).otherwise(is_blank("day_of_week") | malformed | no_date)


def _flagged(raw: DataFrame) -> DataFrame:
    malformed = _holds_malformed_value()
    return raw.select(*RAW_FLIGHT_COLUMNS, (~required_fields_present()).alias("missing_field"),
                         (~airport_codes_valid()).alias("bad_airport_code"), malformed.alias("malformed_value"))


def deal_rows(df: DataFrame, *keys: str, partitions: int = 200) -> DataFrame:
    """``df`` dealt by ``keys`` (default: all columns) before it is grouped by these or by more columns.

    Grouping whole rows keeps every distinct one of a task in memory.  Without this, a
    task that reads a file holds all rows of its part of the file, and small partitions
    are joined again by their compressed size, which is far below that of the rows in
    memory.  Up to 200 partitions, Spark also writes the shuffle without holding
    rows; give more for tables of over a billion rows.
    """
    return df.repartition(partitions, *(keys or df.columns))


def dedupe_rows(df: DataFrame, *keys: str) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, '' differs from NULL).

    With ``keys``, rows that agree in these stay together, so grouping by them needs no further shuffle.
    """
    return deal_rows(df, *keys).dropDuplicates()


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over views named flights, airlines and airports.

def _blank(c: str) -> str:
    return f"coalesce(trim({c}, ' '), '') = ''"


def _code_ok(c: str) -> str:
    return f"coalesce(regexp_full_match(upper(trim({c}, ' ')), '[A-Z]{{3}}'), false)"


FILTER_REQUIRED_FIELDS_SQL = (
    "SELECT * FROM flights WHERE "
    + " AND ".join(f"NOT {_blank(c)}" for c in REQUIRED_FLIGHT_COLUMNS)
)

FILTER_IATA_CODES_SQL = (
    "SELECT * FROM flights WHERE " + " AND ".join(_code_ok(c) for c in AIRPORT_CODE_COLUMNS)
)

CLEAN_AIRLINES_SQL = """
SELECT DISTINCT upper(trim(iata_code, ' ')) AS iata_code, trim(airline, ' ') AS airline
FROM airlines
WHERE length(trim(iata_code, ' ')) = 2
"""

CLEAN_AIRPORTS_SQL = f"""
SELECT upper(trim(iata_code, ' ')) AS iata_code,
       trim(airport, ' ') AS airport,
       trim(city, ' ') AS city,
       upper(trim(state, ' ')) AS state,
       upper(trim(country, ' ')) AS country,
       CAST(trim(latitude, ' ') AS DOUBLE) AS latitude,
       CAST(trim(longitude, ' ') AS DOUBLE) AS longitude
FROM airports
WHERE NOT {_blank('iata_code')} AND NOT {_blank('latitude')} AND NOT {_blank('longitude')}
"""


def _malformed_flight_sql() -> str:
    bad = []
    for c in RAW_FLIGHT_COLUMNS:
        if c in CLEAN_TEXT_COLUMNS:
            continue
        ok = f"coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN trim({c}, ' ') END AS INTEGER) IS NOT NULL, false)"
        bad.append(f"NOT {ok}" if c == "day_of_week" else f"(NOT {_blank(c)} AND NOT {ok})")
    bad.append("TRY_CAST(concat_ws('-', trim(year, ' '), trim(month, ' '), trim(day, ' ')) AS DATE) IS NULL")
    return " OR ".join(bad)


KEPT_FLIGHT_SQL = " AND ".join([f"NOT {_blank(c)}" for c in REQUIRED_FLIGHT_COLUMNS]
                               + [_code_ok(c) for c in AIRPORT_CODE_COLUMNS])
_MALFORMED_FLIGHT_SQL = _malformed_flight_sql()
ACCEPTED_FLIGHT_SQL = f"({KEPT_FLIGHT_SQL}) AND NOT ({_MALFORMED_FLIGHT_SQL})"


def clean_flights_sql(lenient: bool, carried: Sequence[str] = ()) -> str:
    parts = []
    for c in RAW_FLIGHT_COLUMNS:
        if c == "airline":
            e = "trim(airline, ' ')"
        elif c in AIRPORT_CODE_COLUMNS:
            e = f"upper(trim({c}, ' '))"
        elif c in ("tail_number", "cancellation_reason"):
            e = f"nullif(trim({c}, ' '), '')"
        else:
            e = (f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
                 f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END")
            if c in CLEAN_FLAG_COLUMNS:
                e = f"({e}) = 1"
        parts.append(f"{e} AS {c}")
    parts += carried
    date = ("CASE WHEN TRY_CAST(concat_ws('-', year, month, day) AS DATE) IS NOT NULL "
            "THEN make_date(year, month, day) END")
    where = KEPT_FLIGHT_SQL
    if not lenient:
        where = (f"CASE WHEN ({KEPT_FLIGHT_SQL}) AND ({_MALFORMED_FLIGHT_SQL}) "
                 f"THEN error('malformed value in a kept flight row') ELSE ({KEPT_FLIGHT_SQL}) END")
    return f"SELECT *, {date} AS flight_date FROM (SELECT {', '.join(parts)} FROM flights WHERE {where}) AS typed"


CLEAN_FLIGHTS_SQL = clean_flights_sql(lenient=False)
CLEAN_FLIGHTS_LENIENT_SQL = clean_flights_sql(lenient=True)

DEDUPE_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights"
