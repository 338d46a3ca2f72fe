"""Exact rounding and rendering of published measures.

Rates and means are ratios of integers. Rounding them half up through a
double or a decimal quotient can round twice; here the rounded value is
computed with integer division, and only the final ``k / 10^scale`` is a
double, which is the double nearest to the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def half_up_ratio(numerator: Column, denominator: Column, scale: int = 2, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``scale``
    places, for non-negative integer columns; NULL when the denominator is 0
    or NULL. ``factor=100`` gives a percentage."""
    m = 10 ** scale
    den = F.nullif(denominator.cast("long"), F.lit(0))
    num = numerator.cast("long") * F.lit(2 * m * factor) + den
    return _div(num, den * F.lit(2)) / F.lit(float(m))


def signed_half_up_ratio(numerator: Column, denominator: Column, scale: int = 2, factor: int = 1) -> Column:
    """Like :func:`half_up_ratio` for integers of any sign: halves round away
    from zero (``-0.125`` -> ``-0.13``), as ``ROUND_HALF_UP`` does."""
    sign = F.signum(numerator) * F.signum(denominator)
    return sign * half_up_ratio(F.abs(numerator), F.abs(denominator), scale, factor)


def half_up_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """Mean ``total / count`` of non-negative integers rounded half up to
    ``scale`` places; NULL when ``count`` is 0."""
    return half_up_ratio(total, count, scale=scale, factor=1)


def render_fixed(value: Column, scale: int = 2) -> Column:
    """Text with exactly ``scale`` decimals (``50.00``, ``0.00``); NULL stays NULL."""
    return F.round(value, scale).cast(f"decimal(38,{scale})").cast("string")


def render_shortest(value: Column, scale: int = 2) -> Column:
    """Text of the value rounded to ``scale`` places in the shortest form with
    at least one decimal (``1.0``, ``0.5``, ``2.33``); NULL stays NULL."""
    return F.round(value, scale).cast("string")
