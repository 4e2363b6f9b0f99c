"""Numeric expressions: finiteness, safe ratios, equal-width bins, rounding text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """Not null, not NaN, not +/-infinity."""
    c = col(c).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def equal_width_bin(value: Column | str, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of ``value`` over [lo, hi]; the maximum lands in the last bin,
    a constant axis gives bin 1."""
    v = col(value).cast("double")
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((v - lo) / width) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).cast("int")


def signed_fixed(c: Column | str, digits: int) -> Column:
    """Half-to-even rounding, then fixed-point text with a leading sign."""
    r = F.bround(col(c).cast("double"), digits)
    return F.format_string(f"%+.{digits}f", r)


def percent_text(c: Column | str, digits: int = 1) -> Column:
    r = F.bround(col(c).cast("double"), digits)
    return F.concat(F.format_string(f"%.{digits}f", r), F.lit("%"))
