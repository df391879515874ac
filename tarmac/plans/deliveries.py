"""Monthly deliveries of flights, taken in one by one: bad rows set aside, good ones added, gold tables published.

What a delivery brought lies in partitions of its own, so taking it in again
replaces these and nothing else.  Each delivery also leaves the additive sums of
its flights.  The gold tables come from all sums, so flights of earlier
deliveries are never read again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.measures import merge_state
from tarmac.operators import clean
from tarmac.plans import batch_elt, snapshots

DELIVERY = "delivery_no"


def take_in(spark: SparkSession, store: str, delivery_no: int, flights: DataFrame,
            lookups: tuple[DataFrame, DataFrame]) -> None:
    """Add one delivery of raw ``flights`` to the tables under ``store`` and publish new gold tables.

    ``store`` holds ``rejected`` (raw rows that cleaning drops or would fail on,
    with the reasons), ``flights`` (cleaned rows), ``sums`` and ``gold``, the
    published tables (see :mod:`tarmac.plans.snapshots`).  ``lookups`` come from
    :func:`tarmac.plans.batch_elt.gold_lookups`, which fails on a code held twice.
    """

    def keep(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").parquet(f"{store}/{table}/{DELIVERY}={delivery_no}")

    keep(clean.rejected_flights(flights), "rejected")
    keep(clean.clean_accepted_flights(flights), "flights")
    keep(batch_elt.gold_state(spark.read.parquet(f"{store}/flights/{DELIVERY}={delivery_no}")), "sums")
    state = spark.read.parquet(f"{store}/sums").groupBy("gid", *batch_elt.STATE_KEYS).agg(*merge_state())
    state.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snapshots.publish(spark, f"{store}/gold", batch_elt.gold_from_state(state, *lookups))
    finally:
        state.unpersist()


def take_in_all(spark: SparkSession, store: str, delivered: DataFrame, airlines: DataFrame,
                airports: DataFrame) -> DataFrame:
    """Take in every delivery of ``delivered`` by rising number; ``airlines`` and ``airports`` are cleaned lookups.

    Returns for each delivery how many flights it brought, how many were rejected,
    and the total flights of the gold tables published after it.
    """
    lookups = batch_elt.gold_lookups(airlines, airports)
    totals = []
    for (number,) in delivered.select(DELIVERY).distinct().orderBy(DELIVERY).collect():
        take_in(spark, store, number, delivered.where(F.col(DELIVERY) == number), lookups)
        gold = snapshots.open_published(spark, f"{store}/gold", ["airline_performance"])["airline_performance"]
        totals.append((number, gold.agg(F.coalesce(F.sum("total_flights"), F.lit(0))).first()[0]))
    published = spark.createDataFrame(totals, f"{DELIVERY} long, total_flights long")
    if not totals:
        return published.selectExpr(DELIVERY, "0L AS received_flights", "0L AS rejected_flights", "total_flights")
    counts = [spark.read.parquet(f"{store}/{table}").groupBy(F.col(DELIVERY).cast("long").alias(DELIVERY)).agg(
        F.count(F.lit(1)).alias(table)) for table in ("rejected", "flights")]
    rows = published.join(counts[0], DELIVERY, "left").join(counts[1], DELIVERY, "left").fillna(0)
    return rows.select(DELIVERY, (F.col("rejected") + F.col("flights")).alias("received_flights"),
                       F.col("rejected").alias("rejected_flights"), "total_flights")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

DELIVERIES_TO_GOLD_SQL = f"""
WITH d AS (SELECT delivery_no, count(*) AS received, count(*) FILTER (WHERE {clean.ACCEPTED_FLIGHT_SQL}) AS accepted
           FROM flight_deliveries GROUP BY delivery_no)
SELECT delivery_no, received AS received_flights, received - accepted AS rejected_flights,
       CAST(sum(accepted) OVER (ORDER BY delivery_no) AS BIGINT) AS total_flights
FROM d
"""
