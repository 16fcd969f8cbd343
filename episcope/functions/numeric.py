"""Rounding, safe ratios and display formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(num, den, scale: float = 1.0, zero=None) -> Column:
    """``scale * num / den``; a zero or null denominator gives ``zero``."""
    n, d = _c(num), _c(den)
    value = F.try_divide(n.cast("double") * F.lit(float(scale)), d.cast("double"))
    out = F.when(d != 0, value)
    return out if zero is None else F.coalesce(out, F.lit(zero))


def signif(col, digits: int = 3) -> Column:
    """Round to ``digits`` significant digits, halves away from zero, at any size; 0 stays 0."""
    x = _c(col).cast("double")
    return F.when(x.isNotNull(), F.format_string(f"%.{digits - 1}e", x).cast("double"))


def fixed_decimals(col, decimals: int = 1) -> Column:
    """Text with exactly ``decimals`` decimals after half-up rounding."""
    return F.format_string(f"%.{decimals}f", F.round(_c(col), decimals))


def shortest_decimal(col) -> Column:
    """Plain decimal text without trailing zeros (``71.6``, ``105``, ``0``)."""
    s = F.format_string("%.10f", _c(col))
    return F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
