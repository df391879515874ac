"""Loading raw CSV exports by column position as untyped text.

Files have a header line, comma separators and double-quote quoting with
inner quotes doubled.  An empty quoted field ("") is the empty string and
an empty unquoted field is NULL; both are kept apart.  Every column is
text: no type inference, no trimming.  A malformed line (wrong number of
fields, broken quoting) fails the load instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import RAW_AIRLINE_COLUMNS, RAW_AIRPORT_COLUMNS, RAW_FLIGHT_COLUMNS, raw_schema

# A marker that never occurs in the data, so that only truly empty unquoted
# fields (which the parser reports as missing) become NULL, and "" stays ''.
_UNUSED_NULL_MARKER = "\u0001"

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": _UNUSED_NULL_MARKER,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "enforceSchema": "true",
    "columnPruning": "false",  # a line is checked as a whole even when few columns are read
}

# Writer settings producing files this loader reads back unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_raw_csv(spark: SparkSession, path: str, columns: list[str], multiline: bool = False) -> DataFrame:
    """Text columns named ``columns`` (by position) from the CSV files at ``path``.

    ``multiline`` allows quoted line breaks, at the cost of reading each file
    in a single task.
    """
    reader = spark.read.schema(raw_schema(columns)).options(**CSV_READ_OPTIONS)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def load_raw_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    return load_raw_csv(spark, path, RAW_FLIGHT_COLUMNS)


def load_raw_airlines_csv(spark: SparkSession, path: str) -> DataFrame:
    return load_raw_csv(spark, path, RAW_AIRLINE_COLUMNS)


def load_raw_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    return load_raw_csv(spark, path, RAW_AIRPORT_COLUMNS)


def export_csv(df: DataFrame, path: str) -> None:
    """Write text columns as CSV files the loader reads back cell for cell."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
