"""Raw input tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import RAW_AIRLINE_COLUMNS, RAW_AIRPORT_COLUMNS, RAW_FLIGHT_COLUMNS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``; a missing table raises."""
    return spark.read.parquet(table_path(root, name))


def raw_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights").select(*RAW_FLIGHT_COLUMNS)


def raw_airlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airlines").select(*RAW_AIRLINE_COLUMNS)


def raw_airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airports").select(*RAW_AIRPORT_COLUMNS)
