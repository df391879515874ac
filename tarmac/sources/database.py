"""Relational database copies of silver and gold tables over JDBC.

Writes replace the table's contents.  Reads split the table into
``num_partitions`` ranges of a numeric column, so several tasks read in
parallel instead of one connection fetching everything.  The JDBC driver of
the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                    batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df`` (truncating rather than dropping when allowed)."""
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the numeric ``column``.

    The bounds come from one MIN/MAX query pushed to the database.
    """
    props = properties or {}
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) AS bounds"
    lo, hi = spark.read.jdbc(url, bounds_query, properties=props).select(F.col("lo"), F.col("hi")).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)
