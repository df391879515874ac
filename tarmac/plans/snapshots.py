"""Groups of tables that are replaced together, in one step.

Each refresh writes all its tables into a folder of its own.  Only when the last
one is complete does one small file name that folder as published, and a file
appears whole or not at all.  So readers see all old or all new tables, a
refresh that fails half-way changes nothing for them, and a reader can finish on
the tables they opened.  Folders of earlier refreshes stay; delete those that
nobody reads any more when space runs short.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "refresh_no bigint, folder string"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` under ``root`` and make them visible together; returns the folder that holds them.

    Of two refreshes that overlap, both are published one after the other, and
    readers of the newest tables agree on one of them.
    """
    last = _newest(spark, root)
    refresh_no = last[0] + 1 if last else 1
    folder = f"refresh-{refresh_no:09d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    pointer = spark.range(1).select(F.lit(refresh_no).cast("long").alias("refresh_no"), F.lit(folder).alias("folder"))
    pointer.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return f"{root}/{folder}"


def open_published(spark: SparkSession, root: str, names: tuple[str, ...] | list[str]) -> dict[str, DataFrame]:
    """The tables ``names`` of the refresh published last, all from the same one."""
    newest = _newest(spark, root)
    if newest is None:
        raise FileNotFoundError(f"nothing was published under {root}")
    return {name: spark.read.parquet(f"{root}/{newest[1]}/{name}") for name in names}


def _newest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        published = spark.read.schema(_PUBLISHED).parquet(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = published.agg(F.max(F.struct("refresh_no", "folder"))).first()[0]
    return tuple(newest) if newest else None
