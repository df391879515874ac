"""Fleet sizes over any span of months, from one small summary per carrier and month.

A summary is a sketch of the tail numbers flown (HyperLogLog).  Sketches merge
without counting an aircraft twice, so late rows, repeated rows and deliveries
taken in again are harmless, and flights are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import clean
from tarmac.plans import snapshots

SUMMARIES = "fleet_summaries"
#: Power of two of the registers in a sketch: a standard error of about 0.7%.
REGISTER_BITS = 14


def add_flights(spark: SparkSession, store: str, flights: DataFrame) -> None:
    """Bring the summaries under ``store`` up to date with more cleaned flights, in one step for readers."""
    added = flights.groupBy(F.col("airline").alias("iata_code"), "month").agg(
        F.hll_sketch_agg("tail_number", REGISTER_BITS).alias("aircraft"))
    try:
        kept = snapshots.open_published(spark, store, [SUMMARIES])[SUMMARIES]
    except FileNotFoundError:
        merged = added
    else:
        merged = kept.unionByName(added).groupBy("iata_code", "month").agg(F.hll_union_agg("aircraft").alias("aircraft"))
    snapshots.publish(spark, store, {SUMMARIES: merged.coalesce(1)})


def fleet_size_by_period(spark: SparkSession, store: str) -> DataFrame:
    """About how many different aircraft each carrier flew, for every span of months with flights of it."""
    summaries = snapshots.open_published(spark, store, [SUMMARIES])[SUMMARIES]
    span = summaries.withColumn("from_month", F.explode(F.sequence(F.lit(1), "month"))).withColumn(
        "to_month", F.explode(F.sequence("month", F.lit(12))))
    return span.groupBy("iata_code", "from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).cast("double").alias("aircraft"))


# Equivalent SQL (DuckDB) with exact numbers, over flight_deliveries.
EXACT_FLEET_SIZE_SQL = f"""
WITH flights AS (SELECT * FROM flight_deliveries),
     f AS (SELECT DISTINCT airline, month, tail_number FROM ({clean.CLEAN_FLIGHTS_SQL})),
     m AS (SELECT unnest(range(1, 13)) AS month)
SELECT f.airline AS iata_code, a.month AS from_month, b.month AS to_month, count(DISTINCT tail_number) AS aircraft
FROM f JOIN m AS a ON a.month <= f.month JOIN m AS b ON b.month >= f.month
GROUP BY ALL
"""
