"""Normalised match keys for free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_key(col) -> Column:
    """Trimmed, lower-cased text: the comparison key for names and places."""
    return F.lower(F.trim(_c(col)))


def county_key(col, strip_county_suffix: bool = False) -> Column:
    """Match key of a county name; optionally drops a trailing ' county'."""
    k = text_key(col)
    if strip_county_suffix:
        k = F.regexp_replace(k, r" county$", "")
    return k


def five_digit_zip(col) -> Column:
    """The first run of five consecutive digits, or null when there is none."""
    z = F.regexp_extract(_c(col), r"(\d{5})", 1)
    return F.when(z != "", z)


def row_hash(columns) -> Column:
    """Content hash of a row; equal rows share it, times count to the microsecond."""
    row = F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.sha2(row, 256)
