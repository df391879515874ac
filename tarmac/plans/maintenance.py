"""Maintenance jobs around the cleaned and gold tables.

* a partitioned write of the cleaned flights, so reads by month skip files;
* an incremental carrier KPI table that merges new batches of flights into
  additive state instead of rebuilding from all history;
* a reconciliation of the batch and message flows on the same raw rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.measures import STATE_COLUMNS, cleaned_status, kpi_state, merge_state
from tarmac.operators import clean, marts
from tarmac.operators.lookups import unique_lookup
from tarmac.plans.message_flow import silver_from_bronze, topic_messages
from tarmac.schemas import BRONZE_SCHEMAS
from tarmac.sources.messages import decode_messages


def write_partitioned_by_month(flights: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write cleaned flights partitioned by year and month (overwrite); rows per partition.

    Rows are not shuffled before the write: each task writes its rows to the
    partitions they belong to, so one busy month never lands in one task.
    """
    (flights.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("year", "month").parquet(path))
    back = flights.sparkSession.read.parquet(path)
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


# --- incremental carrier KPIs -------------------------------------------------

def carrier_state(flights: DataFrame) -> DataFrame:
    """Additive KPI state per carrier code of a batch of cleaned flights."""
    return flights.groupBy(F.col("airline").alias("iata_code")).agg(*kpi_state(cleaned_status()))


def _state_path(root: str, version: int) -> str:
    return os.path.join(root, f"state-{version:06d}")


def start_carrier_store(history: DataFrame, root: str) -> int:
    """Build version 1 of the carrier state from the history batch."""
    carrier_state(history).write.mode("overwrite").parquet(_state_path(root, 1))
    return 1


def merge_carrier_batch(spark: SparkSession, root: str, version: int, batch: DataFrame) -> int:
    """Merge a new batch: codes seen before are updated, new codes inserted, none removed.

    The state is additive, so the order in which batches arrive does not
    matter.  Returns the new version; each version is a separate folder, so
    the merge never reads and overwrites the same files.
    """
    current = spark.read.parquet(_state_path(root, version))
    merged = current.unionByName(carrier_state(batch)).groupBy("iata_code").agg(*merge_state())
    merged.write.mode("overwrite").parquet(_state_path(root, version + 1))
    return version + 1


def carrier_table(spark: SparkSession, root: str, version: int, airlines: DataFrame) -> DataFrame:
    """The carrier KPI table of a state version, with names and rounding as in the full build."""
    names = unique_lookup(airlines.select("iata_code", F.col("airline").alias("airline_name")),
                          "iata_code", "cleaned airlines")
    state = spark.read.parquet(_state_path(root, version)).select("iata_code", *STATE_COLUMNS)
    return (state.join(names, "iata_code", "left")
            .select("iata_code", "airline_name", *marts.measure_columns(marts.AIRLINE_MEASURES, False)))


# --- flow reconciliation ----------------------------------------------------------

def flow_reconciliation(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Total flights per carrier code under the batch rules and under the message rules.

    The message side encodes the same raw rows as the published messages
    would be and decodes them again, in memory.
    """
    batch = (marts.airline_performance(clean.clean_flights(flights), clean.clean_airlines(airlines))
             .select("iata_code", F.col("total_flights").alias("batch_total_flights")))
    msgs = topic_messages(flights, airlines, airports)
    bronze = {t: decode_messages(msgs.where(F.col("topic") == F.lit(t)), BRONZE_SCHEMAS[t]) for t in BRONZE_SCHEMAS}
    stream = (marts.silver_airline_performance(silver_from_bronze(bronze))
              .groupBy(F.col("AIRLINE").alias("iata_code"))
              .agg(F.sum("total_flights").cast("bigint").alias("stream_total_flights")))
    both = batch.join(stream, "iata_code", "full_outer")
    zero = F.lit(0).cast("bigint")
    return both.select("iata_code", "batch_total_flights", "stream_total_flights",
                       (F.coalesce("batch_total_flights", zero) - F.coalesce("stream_total_flights", zero))
                       .alias("total_difference"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

CLEANED_FLIGHTS_PARTITIONED_WRITE_SQL = (
    f"SELECT year, month, count(*) AS row_count FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f GROUP BY year, month")

INCREMENTAL_GOLD_MERGE_SQL = marts.AIRLINE_PERFORMANCE_SQL


def _reconciliation_sql() -> str:
    """The message side types the raw text the way decoding published messages does."""
    from tarmac.schemas import BRONZE_FLIGHT_SCHEMA, SILVER_REQUIRED_COLUMNS
    from tarmac.sources.messages import typed_text_sql

    bf = ", ".join(f"{typed_text_sql(f'coalesce({f.name.lower()}, {chr(39)}{chr(39)})', f.dataType)} AS {f.name}"
                   for f in BRONZE_FLIGHT_SCHEMA.fields)
    required = " AND ".join(f"{c} IS NOT NULL" for c in SILVER_REQUIRED_COLUMNS)
    return f"""
WITH b AS (SELECT iata_code, total_flights AS batch_total_flights FROM ({marts.AIRLINE_PERFORMANCE_SQL}) AS p),
     bf AS (SELECT {bf} FROM flights),
     ba AS (SELECT coalesce(iata_code, '') AS IATA_CODE, coalesce(airline, '') AS AIRLINE FROM airlines),
     bp AS (SELECT coalesce(iata_code, '') AS IATA_CODE, coalesce(airport, '') AS AIRPORT, coalesce(city, '') AS CITY,
                   coalesce(state, '') AS STATE, coalesce(country, '') AS COUNTRY,
                   {typed_text_sql("coalesce(latitude, '')", BRONZE_FLIGHT_SCHEMA['DEPARTURE_DELAY'].dataType)} AS LATITUDE,
                   {typed_text_sql("coalesce(longitude, '')", BRONZE_FLIGHT_SCHEMA['DEPARTURE_DELAY'].dataType)} AS LONGITUDE
            FROM airports),
     s AS (SELECT DISTINCT bf.*, ba.AIRLINE AS AIRLINE_NAME, bp.AIRPORT AS ORIGIN_AIRPORT_NAME, bp.CITY AS ORIGIN_CITY,
                  bp.STATE AS ORIGIN_STATE, bp.COUNTRY AS ORIGIN_COUNTRY, bp.LATITUDE AS ORIGIN_LATITUDE,
                  bp.LONGITUDE AS ORIGIN_LONGITUDE
           FROM bf LEFT JOIN ba ON bf.AIRLINE = ba.IATA_CODE LEFT JOIN bp ON bf.ORIGIN_AIRPORT = bp.IATA_CODE),
     m AS (SELECT AIRLINE AS iata_code, count(*) AS stream_total_flights FROM s WHERE {required} GROUP BY AIRLINE)
SELECT coalesce(b.iata_code, m.iata_code) AS iata_code, b.batch_total_flights, m.stream_total_flights,
       coalesce(b.batch_total_flights, 0) - coalesce(m.stream_total_flights, 0) AS total_difference
FROM b FULL OUTER JOIN m ON b.iata_code = m.iata_code
"""


FLOW_RECONCILIATION_SQL = _reconciliation_sql()
