"""A history of the carrier KPI table: how its figures stood after each delivery of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import STATE_COLUMNS, cleaned_status, kpi_state
from tarmac.operators import clean, marts
from tarmac.operators.lookups import unique_lookup

DELIVERY = "delivery_no"


def add_deliveries(spark: SparkSession, store: str, delivered: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the KPI table of each delivery to the history under ``store``; returns the whole history.

    ``delivered`` holds raw flight rows with their ``delivery_no``, all rows of one
    delivery or of several.  A delivery that ran before is replaced, and the tables
    of later deliveries, which include its flights, are rebuilt.  Flights are read
    once: each delivery leaves one row of additive sums per carrier, and the
    tables come from these sums.  An empty ``delivered`` changes nothing, but fails
    on a new store, which then has no history to return.
    """
    sums, tables = f"{store}/delivery_sums", f"{store}/airline_performance_history"
    _replace_partitions(_delivery_sums(delivered), sums)
    first = delivered.agg(F.min(DELIVERY)).first()[0]
    if first is not None:
        history = _tables_after_each_delivery(spark.read.parquet(sums), airlines)
        _replace_partitions(history.where(F.col(DELIVERY) >= first), tables)
    history = spark.read.parquet(tables)
    return history.select(F.col(DELIVERY).cast("long"), *(c for c in history.columns if c != DELIVERY))


def _delivery_sums(delivered: DataFrame) -> DataFrame:
    """KPI sums for each delivery and carrier, and one row without a carrier for each delivery.

    That row makes a delivery known, and replaced, even if cleaning drops all its flights.
    """
    flights = clean.clean_flights(delivered, carried=[DELIVERY])
    sums = flights.groupBy(DELIVERY, F.col("airline").alias("iata_code")).agg(*kpi_state(cleaned_status()))
    return sums.unionByName(delivered.select(DELIVERY).distinct(), allowMissingColumns=True)


def _tables_after_each_delivery(sums: DataFrame, airlines: DataFrame) -> DataFrame:
    """The carrier KPI table over all flights up to each delivery, for all deliveries."""
    numbers = [row[0] for row in sums.where("iata_code IS NULL").select(DELIVERY).collect()]
    carriers = sums.where("iata_code IS NOT NULL")
    later = F.filter(F.lit(numbers), lambda number: number >= F.col("first"))
    listed = carriers.groupBy("iata_code").agg(F.min(DELIVERY).alias("first")).select(
        "iata_code", F.explode(later).alias(DELIVERY))
    so_far = Window.partitionBy("iata_code").orderBy(DELIVERY)
    state = listed.join(carriers, ["iata_code", DELIVERY], "left").select(
        "iata_code", DELIVERY, *(F.sum(c).over(so_far).alias(c) for c in STATE_COLUMNS))
    names = unique_lookup(airlines.select("iata_code", F.col("airline").alias("airline_name")),
                          "iata_code", "cleaned airlines")
    return state.join(names, "iata_code", "left").select(
        DELIVERY, "iata_code", "airline_name", *marts.measure_columns(marts.AIRLINE_MEASURES, False))


def _replace_partitions(rows: DataFrame, path: str) -> None:
    """Write ``rows``, replacing the deliveries they hold and no other."""
    (rows.repartition(DELIVERY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DELIVERY).parquet(path))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

_FLIGHTS_SO_FAR_SQL = """
SELECT d.delivery_no, f.* EXCLUDE (delivery_no)
FROM (SELECT DISTINCT delivery_no FROM flight_deliveries) AS d JOIN f ON f.delivery_no <= d.delivery_no
"""

AIRLINE_PERFORMANCE_HISTORY_SQL = f"""
WITH flights AS (SELECT * FROM flight_deliveries),
     f AS ({clean.clean_flights_sql(lenient=False, carried=[DELIVERY])}),
     k AS ({marts.cleaned_kpi_sql([DELIVERY, 'airline'], marts.AIRLINE_MEASURES, _FLIGHTS_SO_FAR_SQL)}),
     a AS ({clean.CLEAN_AIRLINES_SQL})
SELECT k.delivery_no, k.airline AS iata_code, a.airline AS airline_name,
       {', '.join('k.' + m for m in marts.AIRLINE_MEASURES)}
FROM k LEFT JOIN a ON k.airline = a.iata_code
"""
