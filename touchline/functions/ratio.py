"""Exact decimal rounding of integer ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to 2 decimals, computed exactly in integers.

    Both inputs are non-negative integers; the result is NULL when the denominator is 0 or NULL.
    hundredths = floor((200 * n + d) / (2 * d)), i.e. floor(100 * n / d + 1/2).
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    hundredths = _floor_div(n * 200 + d, d * 2)
    return F.when(d > 0, hundredths.cast("double") / 100.0)


def percentage_of(part: Column, whole: Column) -> Column:
    """100 x part / whole, half up to 2 decimals, not capped; 0.0 when whole is 0."""
    return F.coalesce(half_up_ratio(part.cast("long") * 100, whole), F.lit(0.0))
