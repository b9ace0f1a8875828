"""Exact half-up rounding of ratios.

Reports round means and percentages to two places. Rounding a double with
``round`` inherits binary representation error, so ratios of integers are
rounded with integer arithmetic instead: ``floor((2*s*n + d) / (2*d)) / s`` for a
scale ``s = 10**places``. The result is exact for every long numerator and
positive denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Integer floor division for a positive denominator, as a long."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    return F.call_function("div", n - F.pmod(n, d), d)


def ratio_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals, as a double.

    NULL when the denominator is NULL or not positive, so callers choose their own
    fallback with ``coalesce``.
    """
    scale = 10**places
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = floor_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, scaled.cast("double") / F.lit(float(scale)))


def mean_half_up(total: Column, count: Column, places: int = 2, default: float | None = 0.0) -> Column:
    """Mean from a sum and a count, rounded half-up; ``default`` when the count is 0."""
    value = ratio_half_up(total, count, places)
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))
