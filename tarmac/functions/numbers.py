"""Parsing of numeric text, strict or lenient.

Strict parsing stops the Spark job with an error naming the column and the
offending text; lenient parsing turns bad text into NULL.  Both accept an
optional sign and decimal digits after trimming spaces; blank text is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import trimmed

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _parse(c: str | Column, pattern: str, type_name: str) -> tuple[Column, Column, Column]:
    t = trimmed(c)
    value = F.when(t.rlike(pattern), t.try_cast(type_name))
    present = t != F.lit("")
    return t, value, present


def parse_int(c: str | Column) -> Column:
    """Integer from text; blank text and text that is not an integer of 32 bits give NULL."""
    _, value, _ = _parse(c, INTEGER_TEXT, "int")
    return value


def parse_double(c: str | Column) -> Column:
    """Double from decimal text (spaces around allowed); anything else is NULL."""
    _, value, _ = _parse(c, DECIMAL_TEXT, "double")
    return value


def parse_double_strict(c: str | Column, name: str | None = None) -> Column:
    """Double from trimmed text; non-blank text that is not a number fails the job."""
    t, value, present = _parse(c, DECIMAL_TEXT, "double")
    label = name or (c if isinstance(c, str) else "value")
    return F.when(present & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed number in {label}: '"), t, F.lit("'")))).otherwise(value)


__all__ = ["parse_int", "parse_double", "parse_double_strict"]
