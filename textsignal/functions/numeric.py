"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: Column, lo: float, hi: float) -> Column:
    """Bound a number to [lo, hi]; NULL stays NULL (unlike greatest/least)."""
    return F.when(value < lo, F.lit(lo)).when(value > hi, F.lit(hi)).otherwise(value)


def log_ratio(num: Column, den: Column) -> Column:
    """ln(num) - ln(den), natural logarithms."""
    return F.log(num) - F.log(den)


def usable_double(value: Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def share(part: Column, whole: Column, scale: float = 100.0) -> Column:
    """``scale * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(scale), whole.cast("double"))
