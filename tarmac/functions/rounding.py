"""Exact ratios rounded half away from zero to two places.

A mean or a percentage is computed from exact sums and counts.  Both are
cast to decimals so the quotient carries 18 fractional digits before a
single rounding step: a float division followed by rounding would misround
ties such as 201/200, and rounding twice (as ``avg`` of decimals does) can
move a value across a tie.  The result is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_SUM_TYPE = "decimal(20,0)"     # exact sum of integer measures
FRACTION_SUM_TYPE = "decimal(24,4)"  # exact sum of decimal text with up to 4 places
COUNT_TYPE = "decimal(18,0)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2,
                  numerator_type: str = INT_SUM_TYPE) -> Column:
    """round(numerator / denominator, scale) half away from zero, as double.

    NULL when the denominator is 0 or NULL.
    """
    q = F.try_divide(numerator.cast(numerator_type), denominator.cast(COUNT_TYPE))
    return F.round(q, scale).cast("double")


def rounded_pct(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 x part / whole, rounded half away from zero."""
    return rounded_ratio(part * F.lit(100), whole, scale)
