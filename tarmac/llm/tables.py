"""Helpers shared by the corpus operators: reading tables, mapping rows in Python, cutting lineage."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac import workspace

#: Rows turned into Python objects at a time; a batch of long texts is never held twice.
ROWS_AT_ONCE = 256

Columns = dict[str, Any]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def map_rows(df: DataFrame, build: Callable[[], Callable[[Columns], Columns]], schema: StructType) -> DataFrame:
    """``df`` through a Python function of column lists, in pieces of bounded size.

    ``build`` runs once in each task and returns the function, so tokenizers,
    compressors and other objects that cannot be sent are made where they are
    used.  The function may return fewer or more rows than it is given.
    """
    arrow = to_arrow_schema(schema)

    def run(batches):
        function = build()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = batch.slice(start, ROWS_AT_ONCE)
                out = function({name: piece.column(name).to_pylist() for name in piece.schema.names})
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    This cuts the lineage: what follows survives the loss of any executor
    without computing ``df`` again.
    """
    path = workspace.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
