"""The batch ELT: raw text tables -> cleaned typed tables -> gold KPI tables.

Layers are catalog databases (``raw``, ``cleaned``, ``gold`` by default)
whose tables are written with full overwrite, so a rerun on the same input
leaves identical tables.  Order of work and failure behaviour:

1. raw tables are written as loaded;
2. cleaned tables are written; a strict cast error fails the job here;
3. cleaned lookups must have unique codes, else the job fails here;
4. only then are the gold tables built and replaced.

Gold is built from the written cleaned tables.  The three gold tables share
one scan of the cleaned flights through a grouping-sets aggregation, and
names are joined to the small aggregated result afterwards.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.measures import cleaned_status, kpi_state
from tarmac.operators import clean, marts, quality
from tarmac.operators.lookups import unique_lookup
from tarmac.plans import snapshots

RAW_TABLES = ("airlines", "airports", "flights")
GOLD_TABLES = ("airline_performance", "airport_delay_summary", "delay_by_month_weekday")
QUALITY_REPORT = "quality_report"
DEFAULT_LAYERS = {"raw": "raw", "cleaned": "cleaned", "gold": "gold"}

_GOLD_KEYS = {
    "airline_performance": ["airline"],
    "airport_delay_summary": ["origin_airport"],
    "delay_by_month_weekday": ["month", "day_of_week"],
}
STATE_KEYS = ["airline", "origin_airport", "month", "day_of_week"]


def ensure_layer(spark: SparkSession, database: str, warehouse: str) -> None:
    location = os.path.join(warehouse, f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def replace_table(df: DataFrame, database: str, name: str, warehouse: str) -> None:
    """Replace a layer table with ``df``.

    Tables are external, at a fixed path in the layer folder: a run that
    failed while writing may leave files there, and an overwrite to an
    explicit path replaces them, where a managed table would refuse the
    non-empty location on the next run.
    """
    path = os.path.join(warehouse, f"{database}.db", name)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.`{name}`")


def gold_lookups(airlines: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carrier names and airport attributes for the gold tables; a code held twice fails here."""
    return (unique_lookup(airlines.select("iata_code", F.col("airline").alias("airline_name")),
                          "iata_code", "cleaned airlines"),
            unique_lookup(airports.select("iata_code", F.col("airport").alias("airport_name"), "city", "state"),
                          "iata_code", "cleaned airports"))


def gold_state(flights: DataFrame) -> DataFrame:
    """Additive sums of cleaned flights for all three gold tables, from one grouping-sets aggregation."""
    sets = [[F.col(k) for k in keys] for keys in _GOLD_KEYS.values()]
    return flights.groupingSets(sets, *STATE_KEYS).agg(*kpi_state(cleaned_status()), F.grouping_id().alias("gid"))


def gold_from_state(state: DataFrame, carriers: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables from their sums and the checked lookups."""

    def part(name: str) -> DataFrame:
        keys = _GOLD_KEYS[name]
        gid = sum(1 << (len(STATE_KEYS) - 1 - i) for i, c in enumerate(STATE_KEYS) if c not in keys)
        return state.where(F.col("gid") == F.lit(gid))

    airline = (part("airline_performance").withColumnRenamed("airline", "iata_code")
               .join(carriers, "iata_code", "left")
               .select("iata_code", "airline_name", *marts.measure_columns(marts.AIRLINE_MEASURES, False)))
    airport = (part("airport_delay_summary").withColumnRenamed("origin_airport", "iata_code")
               .join(airports, "iata_code", "left")
               .select("iata_code", "airport_name", "city", "state",
                       *marts.measure_columns(marts.AIRPORT_MEASURES, False)))
    mwd = part("delay_by_month_weekday").select(
        "month", "day_of_week", marts.day_name(F.col("day_of_week")).alias("day_name"),
        *marts.measure_columns(marts.MONTH_WEEKDAY_MEASURES, False))
    return {"airline_performance": airline, "airport_delay_summary": airport, "delay_by_month_weekday": mwd}


def gold_tables(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The three gold tables of cleaned flights and the aggregated state they share (cache it while writing).

    Lookups must have unique codes (checked here).
    """
    lookups = gold_lookups(airlines, airports)
    state = gold_state(flights)
    return state, gold_from_state(state, *lookups)


def refresh_gold(spark: SparkSession, root: str, flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> str:
    """Build the gold tables of cleaned rows and replace those published under ``root`` in one step."""
    state, gold = gold_tables(flights, airlines, airports)
    state.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return snapshots.publish(spark, root, gold)
    finally:
        state.unpersist()


def run_batch_elt(spark: SparkSession, flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                  warehouse: str, layers: dict[str, str] = DEFAULT_LAYERS) -> DataFrame:
    """Run the batch ELT; returns (layer, table_name, row_count) for the nine tables.

    Each table lies at ``warehouse``/<layer>.db/<table>, and the quality report of
    the run beside the layers at ``warehouse``/quality_report.  A failed metric
    does not fail the run.
    """
    for db in layers.values():
        ensure_layer(spark, db, warehouse)
    raw_db, clean_db, gold_db = layers["raw"], layers["cleaned"], layers["gold"]
    for name, df in zip(RAW_TABLES, (airlines, airports, flights)):
        replace_table(df, raw_db, name, warehouse)
    raw = {name: spark.table(f"`{raw_db}`.`{name}`") for name in RAW_TABLES}
    replace_table(clean.clean_airlines(raw["airlines"]), clean_db, "airlines", warehouse)
    replace_table(clean.clean_airports(raw["airports"]), clean_db, "airports", warehouse)
    replace_table(clean.clean_flights(raw["flights"], strict=True), clean_db, "flights", warehouse)
    cleaned = {name: spark.table(f"`{clean_db}`.`{name}`") for name in RAW_TABLES}
    state, gold = gold_tables(cleaned["flights"], cleaned["airlines"], cleaned["airports"])
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in gold.items():
            replace_table(df, gold_db, name, warehouse)
    finally:
        state.unpersist()
    report = quality.quality_report(cleaned["flights"], spark.table(f"`{gold_db}`.`airline_performance`"), raw["flights"])
    report.write.mode("overwrite").parquet(os.path.join(warehouse, QUALITY_REPORT))
    return layer_counts(spark, layers)


def layer_counts(spark: SparkSession, layers: dict[str, str] = DEFAULT_LAYERS) -> DataFrame:
    """(layer, table_name, row_count) of the ELT tables, in one job."""
    parts = []
    for layer, db in layers.items():
        for name in (GOLD_TABLES if layer == "gold" else RAW_TABLES):
            parts.append(spark.table(f"`{db}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(db).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def table_inventory(spark: SparkSession, layers: dict[str, str] = DEFAULT_LAYERS) -> DataFrame:
    """Every table of the layer databases with its exact row count, by layer and name."""
    parts = []
    for db in layers.values():
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            parts.append(spark.table(f"`{db}`.`{t.name}`").agg(F.count(F.lit(1)).alias("approx_rows"))
                         .select(F.lit(db).alias("schemaname"), F.lit(t.name).alias("tablename"), "approx_rows"))
    return reduce(DataFrame.unionByName, parts).orderBy("schemaname", "tablename")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): table sizes after a run over the raw views.

def _sizes_sql(layer_col: str, table_col: str, count_col: str) -> str:
    sources = {
        ("raw", "airlines"): "airlines", ("raw", "airports"): "airports", ("raw", "flights"): "flights",
        ("cleaned", "airlines"): f"({clean.CLEAN_AIRLINES_SQL})",
        ("cleaned", "airports"): f"({clean.CLEAN_AIRPORTS_SQL})",
        ("cleaned", "flights"): f"({clean.CLEAN_FLIGHTS_SQL})",
        ("gold", "airline_performance"): f"({marts.AIRLINE_PERFORMANCE_SQL})",
        ("gold", "airport_delay_summary"): f"({marts.AIRPORT_DELAY_SUMMARY_SQL})",
        ("gold", "delay_by_month_weekday"): f"({marts.DELAY_BY_MONTH_WEEKDAY_SQL})",
    }
    parts = [f"SELECT '{layer}' AS {layer_col}, '{name}' AS {table_col}, count(*) AS {count_col} FROM {src} AS t"
             for (layer, name), src in sources.items()]
    return " UNION ALL ".join(parts)


BATCH_ELT_SQL = _sizes_sql("layer", "table_name", "row_count")
TABLE_INVENTORY_SQL = (f"SELECT * FROM ({_sizes_sql('schemaname', 'tablename', 'approx_rows')}) AS s "
                       "ORDER BY schemaname, tablename")
