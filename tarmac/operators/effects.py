"""How much carriers, airports and months each add to arrival delays, once the others are accounted for."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.rounding import rounded_ratio

FACTORS = ("airline", "origin_airport", "destination_airport", "month")
#: Weight of the squared effects against the squared errors; it draws values with few flights towards 0.
SHRINKAGE = 10
#: Minutes that an effect may be away from the exact solution.
TOLERANCE = 0.001
MAX_STEPS = 1000


def shared_flights(flights: DataFrame) -> DataFrame:
    """How many flights, with how many minutes of arrival delay, each two factor values share.

    Counts the flights that were not cancelled and have an arrival delay.  A value paired
    with itself has all its flights.  The size follows from the number of routes, not of flights.
    """
    flown = flights.where("NOT cancelled AND arrival_delay IS NOT NULL")
    flown = flown.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("flights"), F.sum("arrival_delay").alias("delay"))
    values = F.array(*(F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("value")) for name in FACTORS))
    pairs = flown.withColumn("one", F.explode(values)).withColumn("two", F.explode(values))
    return pairs.groupBy("one", "two").agg(F.sum("flights").alias("flights"), F.sum("delay").alias("delay"))


def adjusted_delay_effects(shared: DataFrame) -> DataFrame:
    """Minutes that each carrier, airport and month adds to arrival delays, next to its plain mean delay.

    ``shared`` is the stored result of :func:`shared_flights`; it is read once in each step.
    The effects together explain each delay's distance from the overall mean with the
    smallest squared error, plus a penalty on large effects that makes the solution unique.
    Conjugate gradients find it: Spark multiplies, and only one number for each code
    comes to the driver.
    """
    spark = shared.sparkSession
    own = shared.where("one = two").select("one.*", "flights", "delay").orderBy("factor", "value").toArrow()
    keys = [f"{factor} {value}" for factor, value in zip(own["factor"].to_pylist(), own["value"].to_pylist(), strict=True)]
    place = {key: i for i, key in enumerate(keys)}
    flights, delay = (own[name].to_numpy().astype(float) for name in ("flights", "delay"))
    links = shared.select(_key("one").alias("one"), _key("two").alias("two"), "flights")

    def product(effects: np.ndarray) -> np.ndarray:
        now = spark.createDataFrame(pa.table({"two": keys, "effect": effects}))
        sums = links.join(F.broadcast(now), "two").groupBy("one").agg(F.sum(F.col("flights") * F.col("effect")).alias("sum"))
        out = SHRINKAGE * effects
        for key, total in sums.collect():
            out[place[key]] += total
        return out

    mean = delay.sum() / max(flights.sum(), 1)
    effects = solved(product, delay - mean * flights, flights + SHRINKAGE)
    found = pa.table({"factor": own["factor"], "factor_value": own["value"], "flights": own["flights"], "delay": own["delay"],
                      "effect_min": effects})
    return spark.createDataFrame(found).select(
        "factor", "factor_value", "flights", rounded_ratio(F.col("delay"), F.col("flights")).alias("avg_arrival_delay_min"),
        "effect_min",
    )


def _key(value: str) -> Column:
    return F.concat_ws(" ", f"{value}.factor", f"{value}.value")


def solved(product, wanted: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """The x whose ``product`` is ``wanted``, by conjugate gradients scaled by the diagonal.

    No direction is multiplied by less than SHRINKAGE, so what is left of ``wanted``
    bounds how far each number can be off.
    """
    x, left = np.zeros(len(wanted)), wanted.copy()
    enough = max(TOLERANCE * SHRINKAGE, 1e-13 * np.linalg.norm(wanted))
    step, size = np.zeros(len(wanted)), 1.0
    for _ in range(MAX_STEPS):
        if np.linalg.norm(left) <= enough:
            return x
        scaled = left / diagonal
        size, before = left @ scaled, size
        step = scaled + size / before * step
        moved = product(step)
        pace = size / (step @ moved)
        x, left = x + pace * step, left - pace * moved
    raise ArithmeticError(f"no solution within {MAX_STEPS} steps")
