"""How certain delay rankings are: the ranks that carriers and airports take when flights are drawn again."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import clean

#: Redraws that the ranges come from.
REDRAWS = 500


def delay_rank_ranges(flights: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Delay ranks of carriers and origin airports with the 5% and 95% points of their ranks over all redraws.

    Carriers are ranked by mean arrival delay, airports by mean departure delay, of
    flights that were not cancelled.  In a redraw each flight counts as often as a
    Poisson variable with mean 1 says.  Flights with equal delays add up to one
    Poisson variable, so flights are counted by delay first, and the draws do not
    grow with their number.
    """
    delays = flights.where("NOT cancelled").select(F.explode(F.array(
        F.struct(F.lit("airline").alias("kind"), F.col("airline").alias("iata_code"), F.col("arrival_delay").alias("delay")),
        F.struct(F.lit("airport").alias("kind"), F.col("origin_airport").alias("iata_code"), F.col("departure_delay").alias("delay")),
    )).alias("d")).select("d.*").where("delay IS NOT NULL")
    counted = delays.groupBy("kind", "iata_code", "delay").agg(F.count(F.lit(1)).alias("flights"))

    def redrawn(rows: pd.DataFrame) -> pd.DataFrame:
        kind, code = rows["kind"].iloc[0], rows["iata_code"].iloc[0]
        rows = rows.sort_values("delay")
        delay, flights = rows["delay"].to_numpy(float), rows["flights"].to_numpy(float)
        random = np.random.default_rng(zlib.crc32(f"{kind} {code}".encode()))
        total, weight = np.zeros(redraws), np.zeros(redraws)
        for minutes, times in zip(delay, flights, strict=True):
            drawn = random.poisson(times, redraws)
            total, weight = total + minutes * drawn, weight + drawn
        means = [total_ / weight_ if weight_ else None for total_, weight_ in zip(total, weight, strict=True)]
        return pd.DataFrame({"kind": [kind], "iata_code": [code], "flights": [int(flights.sum())],
                             "means": [[float(delay @ flights / flights.sum()), *means]]})

    means = counted.groupBy("kind", "iata_code").applyInPandas(
        redrawn, "kind string, iata_code string, flights long, means array<double>")
    # The mean at place 0 is that of the flights themselves.
    places = means.select("kind", "iata_code", "flights", F.posexplode("means").alias("redraw", "mean")).where("mean IS NOT NULL")
    ranked = places.withColumn("rank", F.rank().over(Window.partitionBy("kind", "redraw").orderBy(F.desc("mean"))))
    drawn = F.when(F.col("redraw") > 0, F.col("rank"))
    return ranked.groupBy("kind", "iata_code", "flights").agg(
        F.max(F.when(F.col("redraw") == 0, F.col("rank"))).alias("delay_rank"),
        F.percentile_approx(drawn, 0.05, 100_000).alias("rank_low"),
        F.percentile_approx(drawn, 0.95, 100_000).alias("rank_high"))


# Equivalent SQL (DuckDB) of the ranks themselves, without their ranges.
DELAY_RANKS_SQL = f"""
WITH f AS (SELECT * FROM ({clean.CLEAN_FLIGHTS_SQL}) WHERE NOT cancelled),
     d AS (SELECT 'airline' AS kind, airline AS iata_code, arrival_delay AS delay FROM f
           UNION ALL SELECT 'airport', origin_airport, departure_delay FROM f)
SELECT kind, iata_code, count(*) AS flights, rank() OVER (PARTITION BY kind ORDER BY avg(delay) DESC) AS delay_rank
FROM d WHERE delay IS NOT NULL GROUP BY kind, iata_code
"""
