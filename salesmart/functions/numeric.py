"""Rounding and ratio expressions.

Money stays decimal until it is reported, so sums are exact and do not depend on
partitioning.  Ratios are taken in double, in the order ``a / b * 100``, and
rounded half-to-even on the double value (``rint``), which is what pandas and
NumPy give for the same inputs.  A zero divisor gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(col: Column | str) -> Column:
    return _col(col).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double; null when either side is null or ``den`` is 0."""
    return F.try_divide(as_double(num), as_double(den))


def pct(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` in double; null on a zero divisor."""
    return ratio(num, den) * F.lit(100.0)


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, as ``rint(x * 10^p) / 10^p``."""
    scale = float(10**places)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def guarded(value: Column, den: Column) -> Column:
    """``value`` when ``den`` is above 0, otherwise 0.0 (scalar KPIs)."""
    return F.when(den > 0, value).otherwise(F.lit(0.0))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
