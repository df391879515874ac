"""Row-level enrichment of flights with carrier and airport attributes.

These are left joins that keep every flight: a flight with no matching
lookup row gets NULL attributes, and several matching rows give several
output rows.  Lookups are broadcast after a size check, so the large flight
side is never shuffled and a hub airport cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookups import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast
from tarmac.schemas import (
    BRONZE_FLIGHT_SCHEMA,
    SILVER_AIRLINE_COLUMNS,
    SILVER_AIRPORT_COLUMNS,
    SILVER_COLUMNS,
    SILVER_REQUIRED_COLUMNS,
)


def _left_lookup(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                 renames: dict[str, str], max_broadcast_rows: int) -> DataFrame:
    key = "__lookup_key"
    right = dim.select(F.col(dim_key).alias(key), *[F.col(s).alias(t) for s, t in renames.items()])
    right = checked_broadcast(right, max_broadcast_rows)
    joined = facts.join(right, facts[fact_key] == right[key], "left")
    return joined.select(*[facts[c] for c in facts.columns], *[F.col(t) for t in renames.values()])


def join_airline(flights: DataFrame, airlines: DataFrame,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Cleaned flights plus ``airline_name`` from an exact match on the code."""
    return _left_lookup(flights, "airline", airlines, "iata_code", {"airline": "airline_name"}, max_broadcast_rows)


ORIGIN_ATTRIBUTES = {
    "airport": "origin_airport_name",
    "city": "origin_city",
    "state": "origin_state",
    "country": "origin_country",
    "latitude": "origin_latitude",
    "longitude": "origin_longitude",
}


def join_origin_airport(flights: DataFrame, airports: DataFrame,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Cleaned flights plus six origin-airport attributes (the destination is not joined)."""
    return _left_lookup(flights, "origin_airport", airports, "iata_code", ORIGIN_ATTRIBUTES, max_broadcast_rows)


def silver_flights(bronze_flights: DataFrame, bronze_airlines: DataFrame, bronze_airports: DataFrame,
                   require_fields: bool = True,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Silver table of the message flow (38 columns).

    Semantics: each bronze flight is left-joined to every carrier and origin
    airport row with exactly its code, rows equal in all 38 columns are kept
    once, then rows lacking a required field are dropped.

    Plan: the required-field filter and the dedup run on the flights before
    the joins, against de-duplicated lookups.  Because the joins add the same
    attributes to equal flights, this gives the same rows while the dedup
    shuffle carries 31 columns instead of 38 and happens before any fan-out.
    """
    flights = bronze_flights.select(*[f.name for f in BRONZE_FLIGHT_SCHEMA.fields])
    if require_fields:
        flights = flights.dropna(subset=SILVER_REQUIRED_COLUMNS)
    flights = flights.dropDuplicates()
    airlines = bronze_airlines.select("IATA_CODE", *SILVER_AIRLINE_COLUMNS).distinct()
    airports = bronze_airports.select("IATA_CODE", *SILVER_AIRPORT_COLUMNS).distinct()
    out = _left_lookup(flights, "AIRLINE", airlines, "IATA_CODE", SILVER_AIRLINE_COLUMNS, max_broadcast_rows)
    out = _left_lookup(out, "ORIGIN_AIRPORT", airports, "IATA_CODE", SILVER_AIRPORT_COLUMNS, max_broadcast_rows)
    return out.select(*SILVER_COLUMNS)


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with a value (not NULL, not NaN) in every column of ``subset`` (default: all).

    An empty string counts as a value.
    """
    return df.dropna(how="any", subset=subset)


def complete_silver_flights(bronze_flights: DataFrame, bronze_airlines: DataFrame, bronze_airports: DataFrame,
                            max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Silver rows with no NULL or NaN in any of the 38 columns.

    The NULL/NaN test runs once, after the joins: adding a second, early
    test on the flight columns makes Catalyst's constraint inference grow
    without bound on this 38-column plan.
    """
    joined = silver_flights(bronze_flights, bronze_airlines, bronze_airports, require_fields=False,
                            max_broadcast_rows=max_broadcast_rows)
    return drop_incomplete_rows(joined)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): silver over the whole topic log.

def _silver_sql(complete: bool) -> str:
    from tarmac.schemas import BRONZE_SCHEMAS
    from tarmac.sources.messages import decoded_topic_sql

    bf = decoded_topic_sql("flights", BRONZE_SCHEMAS["flights"])
    ba = decoded_topic_sql("airlines", BRONZE_SCHEMAS["airlines"])
    bp = decoded_topic_sql("airports", BRONZE_SCHEMAS["airports"])
    added = ["ba.AIRLINE AS AIRLINE_NAME"] + [f"bp.{s} AS {t}" for s, t in SILVER_AIRPORT_COLUMNS.items()]
    joined = (f"SELECT DISTINCT bf.*, {', '.join(added)} FROM ({bf}) AS bf "
              f"LEFT JOIN ({ba}) AS ba ON bf.AIRLINE = ba.IATA_CODE "
              f"LEFT JOIN ({bp}) AS bp ON bf.ORIGIN_AIRPORT = bp.IATA_CODE")
    needed = SILVER_COLUMNS if complete else SILVER_REQUIRED_COLUMNS
    cond = " AND ".join(f"{c} IS NOT NULL" for c in needed)
    if complete:
        cond += " AND " + " AND ".join(f"NOT isnan({c})" for c in SILVER_COLUMNS
                                       if c in {f.name for f in BRONZE_SCHEMAS["flights"].fields
                                                if f.dataType.typeName() == "double"}
                                       or c in ("ORIGIN_LATITUDE", "ORIGIN_LONGITUDE"))
    return f"SELECT * FROM ({joined}) AS j WHERE {cond}"


SILVER_SQL = _silver_sql(complete=False)
COMPLETE_SILVER_SQL = _silver_sql(complete=True)


def _join_sql() -> tuple[str, str]:
    from tarmac.operators.clean import CLEAN_AIRLINES_SQL, CLEAN_AIRPORTS_SQL, CLEAN_FLIGHTS_SQL

    airline = (f"SELECT f.*, a.airline AS airline_name FROM ({CLEAN_FLIGHTS_SQL}) AS f "
               f"LEFT JOIN ({CLEAN_AIRLINES_SQL}) AS a ON f.airline = a.iata_code")
    attrs = ", ".join(f"p.{s} AS {t}" for s, t in ORIGIN_ATTRIBUTES.items())
    origin = (f"SELECT f.*, {attrs} FROM ({CLEAN_FLIGHTS_SQL}) AS f "
              f"LEFT JOIN ({CLEAN_AIRPORTS_SQL}) AS p ON f.origin_airport = p.iata_code")
    return airline, origin


JOIN_AIRLINE_SQL, JOIN_ORIGIN_AIRPORT_SQL = _join_sql()
