"""Formatting page views per visitor the way a 32-bit float counter prints it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_ratio_text(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` computed as a 32-bit float, written with exactly two decimals,
    rounding half to even on that float's value: 9/8 -> ``1.12``, 11/8 -> ``1.38``,
    41/40 -> ``1.02``, 43/40 -> ``1.08``.  Null when the denominator is zero or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    as_float = F.try_divide(num.cast("double"), den.cast("double")).cast("float").cast("double")
    return F.bround(as_float, 2).cast("decimal(20,2)").cast("string")
