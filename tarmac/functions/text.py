"""Text normalisation predicates and expressions.

Trimming removes leading and trailing space characters only; tabs and other
white space stay, as in SQL ``TRIM``.  Spark's ``trim`` behaves this way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code of exactly three letters A to Z.  \A and \z anchor the whole text, so
# a trailing newline does not pass (Java's $ would accept one).
THREE_LETTER_CODE = r"\A[A-Z]{3}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing spaces removed."""
    return F.trim(col(c))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return F.coalesce(trimmed(c) == F.lit(""), F.lit(True))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with blank values turned into NULL."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def is_airport_code(c: str | Column, normalise: bool = True) -> Column:
    """True when the code is three letters A-Z; NULL when the code is NULL.

    With ``normalise`` the text is trimmed and upper-cased first.
    """
    v = F.upper(trimmed(c)) if normalise else col(c)
    return v.rlike(THREE_LETTER_CODE)
