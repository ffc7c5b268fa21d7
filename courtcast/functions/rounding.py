"""Exact decimal rounding for ratios of non-negative integer sums.

Rounding a binary double to two places can land on the wrong side of a half
(``round(1.005, 2)``). These helpers round the exact rational ``num / den``
half away from zero using integer arithmetic and divide by 100 last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up to 2 places; null when ``den`` is 0.

    Valid for ``num >= 0`` and ``den > 0``: floor((200*scale*num + den) / (2*den)).
    """
    num = num.cast("long")
    den = den.cast("long")
    steps = F.floor(F.try_divide(num * (200 * scale) + den, den * 2))
    return (steps / 100.0).cast("double")


def percent_2dp(made: Column, attempted: Column) -> Column:
    """100 * made / attempted to 2 places, half away from zero."""
    return hundredths(made, attempted, scale=100)


def mean_2dp(total: Column, count: Column) -> Column:
    """Mean of non-negative integers to 2 places, half away from zero."""
    return hundredths(total, count)


def round_2dp(x: Column) -> Column:
    """Two-place rounding of a measured double (half away from zero)."""
    return F.round(x, 2)
