"""Lookup (dimension) handling: key checks and size-checked broadcasts.

Carrier and airport lookups are small, but nothing guarantees it.  Before a
lookup is broadcast its rows are counted (one aggregate over the lookup
only); beyond ``max_broadcast_rows`` the join is left to Spark's shuffle
joins, where adaptive execution can still split a skewed hub key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


class KeyViolation(ValueError):
    """A lookup holds a key twice or a NULL key."""


@dataclass(frozen=True)
class LookupProfile:
    rows: int
    distinct_keys: int
    null_keys: int

    @property
    def unique(self) -> bool:
        return self.null_keys == 0 and self.rows == self.distinct_keys


def profile(dim: DataFrame, key: str) -> LookupProfile:
    """Row count, distinct non-NULL keys and NULL keys of a lookup."""
    r = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
    ).first()
    return LookupProfile(int(r["rows"]), int(r["keys"]), int(r["nulls"]))


def sized(dim: DataFrame, rows: int, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The lookup, marked for broadcast when its known row count is small."""
    return F.broadcast(dim) if rows <= max_broadcast_rows else dim


def checked_broadcast(dim: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Count the lookup and broadcast it only when it is small enough."""
    return sized(dim, dim.count(), max_broadcast_rows)


def unique_lookup(dim: DataFrame, key: str, label: str,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The lookup, after checking that ``key`` is unique and never NULL.

    Raises :class:`KeyViolation` otherwise; a duplicated key would fan out
    every join on it.
    """
    p = profile(dim, key)
    if not p.unique:
        raise KeyViolation(
            f"{label}: {p.rows} rows but {p.distinct_keys} distinct {key} values and {p.null_keys} NULL keys"
        )
    return sized(dim, p.rows, max_broadcast_rows)
