"""Layout of published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def padded(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the text ``columns`` filled up from the left with spaces, each to its longest value."""
    widths = df.agg(*(F.coalesce(F.max(F.length(c)), F.lit(0)).alias(f"_width_{c}") for c in columns))
    wide = df.join(F.broadcast(widths))  # one row
    return wide.withColumns({c: F.lpad(c, F.col(f"_width_{c}"), F.lit(" ")) for c in columns}).drop(*widths.columns)
