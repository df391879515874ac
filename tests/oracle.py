"""Comparison of Spark results with equivalent DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["flights", "airlines", "airports", "topic_messages", "flight_deliveries", "fleet_flights", "carrier_names"]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False):
    a, b = normalise(spark_rows), normalise(sql_rows)
    if ordered:
        assert a == b, _diff(a, b)
    else:
        ca, cb = Counter(a), Counter(b)
        assert ca == cb, _diff(sorted(ca - cb, key=repr), sorted(cb - ca, key=repr))


def _diff(a, b) -> str:
    return f"spark-only/first: {list(a)[:5]}\nsql-only/second: {list(b)[:5]}"
