"""Exact ratios rounded half up, computed on integers.

Rounding a double such as 23/40 gives 0.58 on one engine and 0.57 on another.
These expressions work on whole numbers instead: for non-negative ``n`` and
positive ``d``, ``floor((2 * 10^k * n + d) / (2 * d))`` is ``n / d`` rounded half
up to ``k`` places, in units of ``10^-k``. A zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio_units(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places``, as a long count of ``10^-places``."""
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    top = n * F.lit(2 * 10**places) + d
    bottom = F.when(d != 0, d * 2)
    return F.call_function("div", top, bottom)


def exact_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places``, as a double; NULL for a zero divisor."""
    return (rounded_ratio_units(numerator, denominator, places) / F.lit(10**places)).cast("double")
