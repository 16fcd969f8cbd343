"""Gap-free calendars (date spines) per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_range_per_group(df: DataFrame, date: str, keys: Sequence[str] = (),
                         out: str = "date") -> DataFrame:
    """Every calendar date from each group's earliest to latest non-null ``date``.

    The min/max aggregate combines map-side; the exploded spine is bounded by
    the calendar span times the number of groups, whatever the input size.
    """
    bounds = (df.where(F.col(date).isNotNull()).groupBy(*keys)
              .agg(F.min(date).alias("_lo"), F.max(date).alias("_hi")))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(out))


def densify(events: DataFrame, spine: DataFrame, keys: Sequence[str], date: str = "date",
            fill: dict[str, object] | None = None) -> DataFrame:
    """Left join of per-date measures onto a spine; absent measures take ``fill``."""
    joined = spine.join(events, on=[*keys, date], how="left")
    return joined.na.fill(fill) if fill else joined
