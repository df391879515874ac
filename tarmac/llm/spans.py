"""Labelled spans of text, found by fixed patterns and by the methods that look further."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

#: kind, start and end (code points, end exclusive), and whether a fixed pattern alone finds it.
SPANS = ArrayType(
    StructType(
        [
            StructField("kind", StringType()),
            StructField("start", LongType()),
            StructField("end", LongType()),
            StructField("by_pattern", BooleanType()),
        ]
    )
)

Span = tuple[str, int, int]


def ordered(base: Iterable[Span], added: Iterable[Span], kinds: Sequence[str]) -> list[dict]:
    """Spans as rows by start, then by kind in the order of ``kinds``, then by end; repeats are merged."""
    base = set(base)
    spans = sorted(base.union(added), key=lambda span: (span[1], kinds.index(span[0]), span[2]))
    return [{"kind": k, "start": s, "end": e, "by_pattern": (k, s, e) in base} for k, s, e in spans]


def summarised(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """One row per document: pattern matches per kind, a digest of them, and all spans as text."""
    by_pattern = F.filter("found", lambda span: span["by_pattern"])
    counts = [F.size(_of_kind(by_pattern, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(_text(by_pattern), 256).alias("base_sha256"), _text(F.col("found")).alias("spans")
    )


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
