"""The message ELT: publish rows as messages, stream them to bronze, build
silver and the three gold KPI tables.

Silver rules: exact-code left joins to carriers and origin airports, rows
equal in all 38 columns kept once, rows lacking a required field dropped
(see :func:`tarmac.operators.enrich.silver_flights`).

Gold: the three KPI tables are computed from one scan of silver with a
single grouping-sets aggregation (one shuffle for all three), and the
small aggregated result is cached while the three tables are written.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.measures import kpi_state, message_status
from tarmac.operators import enrich, marts
from tarmac.operators.quality import row_counts
from tarmac.schemas import SILVER_COLUMNS
from tarmac.sources.messages import encode_messages
from tarmac.streaming.bronze import BronzeTarget, await_all, read_bronze, start_bronze_stream

TOPICS = ("flights", "airlines", "airports")
FLIGHT_PARTITIONS = 3

GOLD_KEYS = {
    "airline_performance": ["AIRLINE", "AIRLINE_NAME"],
    "airport_delay_summary": ["ORIGIN_AIRPORT", "ORIGIN_AIRPORT_NAME", "ORIGIN_CITY", "ORIGIN_STATE"],
    "delay_by_month_weekday": ["MONTH", "DAY_OF_WEEK"],
}
GOLD_MEASURES = {
    "airline_performance": marts.AIRLINE_MEASURES,
    "airport_delay_summary": marts.AIRPORT_MEASURES,
    "delay_by_month_weekday": marts.MONTH_WEEKDAY_MEASURES,
}


def topic_messages(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """(topic, msg_key, msg_value) for every row; flights keyed by flight number."""
    parts = [
        encode_messages(flights, "flight_number").withColumn("topic", F.lit("flights")),
        encode_messages(airlines).withColumn("topic", F.lit("airlines")),
        encode_messages(airports).withColumn("topic", F.lit("airports")),
    ]
    return reduce(DataFrame.unionByName, parts).select("topic", "msg_key", "msg_value")


def publish_topics(log, flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Publish one message per row to topics flights, airlines and airports.

    Returns (topic, messages), counted as the messages are written.  A missing
    source table fails before anything is sent.
    """
    sent = Observation()
    counts = [F.count_if(F.col("topic") == F.lit(topic)).alias(topic) for topic in TOPICS]
    log.publish(topic_messages(flights, airlines, airports).observe(sent, *counts), {"flights": FLIGHT_PARTITIONS})
    rows = [(topic, sent.get[topic]) for topic in TOPICS]
    return flights.sparkSession.createDataFrame(rows, "topic string, messages bigint")


def publish_to_gold(spark: SparkSession, log, flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                    root: str) -> DataFrame:
    """Publish the raw rows to ``log``, then run the message ELT over it; returns the carrier KPIs.

    The three gold tables lie under ``root``/gold.  Publishing the same rows again
    changes neither silver nor gold, which keep repeated rows once.
    """
    publish_topics(log, flights, airlines, airports)
    streaming_elt(spark, log, root)
    return spark.read.parquet(os.path.join(root, "gold", "airline_performance"))


def bronze_targets(root: str) -> dict[str, BronzeTarget]:
    return {t: BronzeTarget.under(os.path.join(root, "bronze"), t) for t in TOPICS}


def stream_all_to_bronze(spark: SparkSession, log, targets: dict[str, BronzeTarget]) -> dict[str, DataFrame]:
    """Drain the three topics into their bronze datasets, concurrently."""
    await_all([start_bronze_stream(spark, log, t, targets[t]) for t in TOPICS])
    return {t: read_bronze(spark, t, targets[t]) for t in TOPICS}


def silver_from_bronze(bronze: dict[str, DataFrame]) -> DataFrame:
    return enrich.silver_flights(bronze["flights"], bronze["airlines"], bronze["airports"])


def gold_from_silver(silver: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The three gold tables from one grouping-sets aggregation of silver.

    Returns the aggregated state (to be cached by the caller while the
    tables are written) and the three table DataFrames derived from it.
    """
    cols: list[str] = []
    for keys in GOLD_KEYS.values():
        cols += [k for k in keys if k not in cols]
    sets = [[F.col(k) for k in keys] for keys in GOLD_KEYS.values()]
    state = silver.groupingSets(sets, *cols).agg(*kpi_state(message_status()), F.grouping_id().alias("gid"))
    tables = {}
    for name, keys in GOLD_KEYS.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)
        part = state.where(F.col("gid") == F.lit(gid))
        tables[name] = part.select(*keys, *marts.measure_columns(GOLD_MEASURES[name], True))
    return state, tables


def write_overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def build_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> DataFrame:
    """Write the three gold tables (full overwrite); returns (table_name, row_count)."""
    state, tables = gold_from_silver(silver)
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in tables.items():
            write_overwrite(df, os.path.join(gold_root, name))
    finally:
        state.unpersist()
    written = {name: spark.read.parquet(os.path.join(gold_root, name)) for name in tables}
    return row_counts(written)


def streaming_elt(spark: SparkSession, log, root: str) -> DataFrame:
    """Topic log -> bronze (streams) -> silver -> gold, all under ``root``.

    Returns (layer, table_name, row_count) for the 3 bronze datasets, silver
    and the 3 gold tables as they stand after the run.
    """
    bronze = stream_all_to_bronze(spark, log, bronze_targets(root))
    silver_path = os.path.join(root, "silver")
    write_overwrite(silver_from_bronze(bronze), silver_path)
    silver = spark.read.parquet(silver_path).select(*SILVER_COLUMNS)
    gold = build_gold(spark, silver, os.path.join(root, "gold"))
    bronze_counts = row_counts(bronze).withColumn("layer", F.lit("bronze"))
    silver_counts = row_counts({"silver": silver}).withColumn("layer", F.lit("silver"))
    gold_counts = gold.withColumn("layer", F.lit("gold"))
    return (bronze_counts.unionByName(silver_counts).unionByName(gold_counts)
            .select("layer", "table_name", "row_count"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

PUBLISH_TOPICS_SQL = """
SELECT 'flights' AS topic, count(*) AS messages FROM flights
UNION ALL SELECT 'airlines', count(*) FROM airlines
UNION ALL SELECT 'airports', count(*) FROM airports
"""

_GOLD_SQL = {
    "airline_performance": marts.SILVER_AIRLINE_PERFORMANCE_SQL,
    "airport_delay_summary": marts.SILVER_AIRPORT_DELAY_SUMMARY_SQL,
    "delay_by_month_weekday": marts.SILVER_DELAY_BY_MONTH_WEEKDAY_SQL,
}

SILVER_TO_GOLD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) AS g" for name, sql in _GOLD_SQL.items())


def _streaming_elt_sql() -> str:
    from tarmac.operators.enrich import SILVER_SQL

    bronze = " UNION ALL ".join(
        f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS row_count FROM topic_messages WHERE topic = '{t}'"
        for t in TOPICS)
    silver = f"SELECT 'silver', 'silver', count(*) FROM ({SILVER_SQL}) AS s"
    gold = " UNION ALL ".join(f"SELECT 'gold', '{name}', count(*) FROM ({sql}) AS g" for name, sql in _GOLD_SQL.items())
    return f"{bronze} UNION ALL {silver} UNION ALL {gold}"


STREAMING_ELT_SQL = _streaming_elt_sql()
