"""Exact percentage and rounding helpers.

Percentages are computed in integer arithmetic so that rounding is exact
(no double rounding through a decimal or float intermediate), then turned
into a double.  A zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_div(n: Column, d: Column) -> Column:
    """Integer quotient of non-negative longs ``n`` and ``d`` (``d > 0``)."""
    divisible = (n - n % d).cast("decimal(38,0)")
    return (divisible / d.cast("decimal(38,0)")).cast("long")


def pct(numerator: Column, denominator: Column, digits: int = 2, half_even: bool = False) -> Column:
    """``numerator * 100 / denominator`` rounded to ``digits`` decimals.

    Halves round away from zero by default, or to even with ``half_even``.
    Both inputs are non-negative counts.
    """
    scale = 10 ** digits
    n = numerator.cast("long") * F.lit(100 * scale)
    d = denominator.cast("long")
    whole = exact_div(n, d)
    twice_rem = (n - whole * d) * 2
    if half_even:
        up = (twice_rem > d) | ((twice_rem == d) & (whole % 2 == 1))
    else:
        up = twice_rem >= d
    rounded = whole + F.when(up, 1).otherwise(0)
    return F.when(d > 0, rounded.cast("double") / F.lit(float(scale)))
