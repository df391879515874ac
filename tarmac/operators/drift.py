"""Shifts of delays and flight times between one delivery of flights and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import clean

MEASURES = ("departure_delay", "arrival_delay", "taxi_out", "taxi_in", "air_time", "distance")
#: A shift is reported above this, plus what chance explains between samples of the two sizes at the 1% level.
TOLERATED, CHANCE = 0.05, 1.63


def value_counts(flights: DataFrame) -> DataFrame:
    """How many flights of each delivery have each value of a measure.

    ``flights`` are cleaned flights with their ``delivery_no``.  Measures are whole
    minutes or miles, so the counts stay small however many flights there are.
    Cancelled flights are left out, repeated rows count.
    """
    measured = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).cast("long").alias("value")) for name in MEASURES)))
    return flights.where("NOT cancelled").select("delivery_no", measured.alias("m")).groupBy("delivery_no", "m.measure", "m.value").agg(
        F.count(F.lit(1)).alias("flights"))


def delivery_drift(counts: DataFrame) -> DataFrame:
    """Each delivery's measures compared with those of the delivery before it, from their value counts.

    ``shift`` is the largest difference between the two deliveries' shares of values
    up to any number: 0 for equal distributions, 1 for separate ones.  ``counts`` is
    read several times, so store it first.
    """
    present = F.when(F.col("value").isNotNull(), F.col("flights"))
    sizes = counts.groupBy("delivery_no", "measure").agg(
        F.sum("flights").alias("operated_flights"), F.coalesce(F.sum(present), F.lit(0)).alias("present"))
    order = Window.partitionBy("measure").orderBy("delivery_no")
    pairs = sizes.select("*", F.lag("delivery_no").over(order).alias("earlier_no"), F.lag("present").over(order).alias("earlier")).where(
        "earlier_no IS NOT NULL")
    # Each count is used twice: with its sign for its own delivery, and against it for the next one.
    share = F.col("flights") / F.col("present")
    values = counts.where("value IS NOT NULL").join(sizes.select("delivery_no", "measure", "present"), ["delivery_no", "measure"])
    own = values.select("delivery_no", "measure", "value", share.alias("share"))
    before = values.withColumnRenamed("delivery_no", "earlier_no").join(
        pairs.select("delivery_no", "measure", "earlier_no"), ["earlier_no", "measure"]).select(
        "delivery_no", "measure", "value", (-share).alias("share"))
    up_to = Window.partitionBy("delivery_no", "measure").orderBy("value")
    differences = own.unionByName(before).withColumn("difference", F.abs(F.sum("share").over(up_to)))
    shifts = differences.groupBy("delivery_no", "measure").agg(F.max("difference").alias("largest"))
    shift = F.when((F.col("present") > 0) & (F.col("earlier") > 0), F.col("largest"))
    limit = TOLERATED + CHANCE * F.sqrt(1 / F.col("present") + 1 / F.col("earlier"))
    return pairs.join(shifts, ["delivery_no", "measure"], "left").withColumn("shift", shift).select(
        "delivery_no", "measure", "operated_flights", (F.col("operated_flights") - F.col("present")).alias("missing_values"),
        "shift", F.when(F.col("shift").isNull(), False).otherwise(F.col("shift") > limit).alias("shifted"))


# Equivalent SQL (DuckDB) over flight_deliveries.
DELIVERY_DRIFT_SQL = f"""
WITH flights AS (SELECT * FROM flight_deliveries),
     f AS (SELECT * FROM ({clean.clean_flights_sql(lenient=False, carried=['delivery_no'])}) WHERE NOT cancelled),
     m AS ({' UNION ALL '.join(f"SELECT delivery_no, '{name}' AS measure, {name} AS value FROM f" for name in MEASURES)}),
     s AS (SELECT delivery_no, measure, count(*) AS rows, count(value) AS n,
                  lag(delivery_no) OVER w AS earlier_no, lag(count(value)) OVER w AS earlier
           FROM m GROUP BY delivery_no, measure WINDOW w AS (PARTITION BY measure ORDER BY delivery_no)),
     v AS (SELECT DISTINCT measure, value FROM m WHERE value IS NOT NULL),
     c AS (SELECT s.delivery_no, s.measure, v.value,
                  (SELECT count(*) FROM m WHERE m.delivery_no = s.delivery_no AND m.measure = s.measure AND m.value <= v.value) / s.n
                - (SELECT count(*) FROM m WHERE m.delivery_no = s.earlier_no AND m.measure = s.measure AND m.value <= v.value) / s.earlier AS gap
           FROM s JOIN v USING (measure) WHERE s.earlier_no IS NOT NULL AND s.n > 0 AND s.earlier > 0),
     g AS (SELECT delivery_no, measure, max(abs(gap)) AS shift FROM c GROUP BY delivery_no, measure)
SELECT s.delivery_no, s.measure, s.rows AS operated_flights, s.rows - s.n AS missing_values, g.shift,
       coalesce(g.shift > 0.05 + 1.63 * sqrt(1 / s.n + 1 / s.earlier), false) AS shifted
FROM s LEFT JOIN g USING (delivery_no, measure) WHERE s.earlier_no IS NOT NULL
"""
