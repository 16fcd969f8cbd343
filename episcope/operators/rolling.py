"""Ordered-series operators: rolling, cumulative, gap filling, top-n, blocks.

All windows take their ordering and partition keys explicitly.  They are
meant for series that have already been aggregated to one row per group and
date, so each window partition is bounded by the calendar, not the feed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: str | Column, lo, hi, frame: str = "rows"):
    w = Window.partitionBy(*keys).orderBy(order)
    return w.rowsBetween(lo, hi) if frame == "rows" else w.rangeBetween(lo, hi)


def rolling(value: str, order: str, keys: Sequence[str] = (), size: int = 7,
            fn: str = "sum", side: str = "trailing", full_only: bool = False,
            frame: str = "rows") -> Column:
    """Rolling ``fn`` (sum or avg) over ``size`` rows (or days for frame='range').

    ``side='trailing'`` covers the row and the ``size-1`` before it;
    ``side='forward'`` the row and the ``size-1`` after it.  Windows are partial
    at the series edges unless ``full_only``, which yields 0 until the frame
    holds ``size`` rows.  With ``frame='range'`` ``order`` must be a day number.
    """
    lo, hi = (-(size - 1), 0) if side == "trailing" else (0, size - 1)
    w = _window(keys, order, lo, hi, frame)
    agg = {"sum": F.sum, "avg": F.avg}[fn](value).over(w)
    if full_only:
        return F.when(F.count(F.lit(1)).over(w) == size, agg).otherwise(F.lit(0.0))
    return agg


def cumulative(value, order: str, keys: Sequence[str] = ()) -> Column:
    """Running total through the current row."""
    w = _window(keys, order, Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def carry_forward(value: str, order: str, keys: Sequence[str] = ()) -> Column:
    """Last non-null value at or before the row (LOCF); null when none."""
    w = _window(keys, order, Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(w)


def carry_backward(value: str, order: str, keys: Sequence[str] = ()) -> Column:
    """Next non-null value at or after the row (NOCB); null when none."""
    w = _window(keys, order, Window.currentRow, Window.unboundedFollowing)
    return F.first(value, ignorenulls=True).over(w)


def fill_gaps(value: str, order: str, keys: Sequence[str] = (), backward: bool = True) -> Column:
    """LOCF, then NOCB for leading gaps when ``backward``."""
    fwd = carry_forward(value, order, keys)
    return F.coalesce(fwd, carry_backward(value, order, keys)) if backward else fwd


def position(order: str | Column, keys: Sequence[str] = (), descending: bool = False) -> Column:
    """1-based row number within each group, oldest first unless ``descending``."""
    o = order if isinstance(order, Column) else F.col(order)
    return F.row_number().over(Window.partitionBy(*keys).orderBy(o.desc() if descending else o))


def latest_n(df: DataFrame, order: str, n: int, keys: Sequence[str] = (), skip: int = 0) -> DataFrame:
    """Per group, skip the ``skip`` newest rows by ``order`` and keep the next ``n``."""
    rn = position(order, keys, descending=True)
    return (df.withColumn("_rn", rn).where((F.col("_rn") > skip) & (F.col("_rn") <= skip + n))
            .drop("_rn"))


def run_number(value: str, order: str, keys: Sequence[str] = ()) -> Column:
    """Number of the unbroken run of equal values, from 1, to which the row belongs."""
    w = Window.partitionBy(*keys).orderBy(order)
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(w)) | (F.row_number().over(w) == 1)
    return F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def over_group(fn: Column, keys: Sequence[str] = ()) -> Column:
    """An aggregate over the whole group attached to every row."""
    return fn.over(Window.partitionBy(*keys))
