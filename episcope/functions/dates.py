"""Date parsing and calendar keys as column expressions.

Text dates are validated by shape before parsing so that only the documented
layouts are accepted; anything else becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_us_date(col) -> Column:
    """``M/d/yyyy``: one- or two-digit month and day, four-digit year."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "M/d/yyyy"))


def parse_mdy_padded(col) -> Column:
    """``MM/dd/yyyy`` with two-digit month and day; ``00/00/0000`` is null."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(c, "MM/dd/yyyy"))


def parse_iso_date(col) -> Column:
    """``yyyy-MM-dd``; empty or other text is null."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_iso_or_us_date(col) -> Column:
    """``yyyy-MM-dd`` or ``MM/dd/yyyy``, whichever the text has."""
    return F.coalesce(parse_iso_date(col), parse_mdy_padded(col))


def week_start(col) -> Column:
    """Monday on or before the date."""
    return F.to_date(F.date_trunc("week", _c(col)))


def month_start(col) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(col), "month")


def day_number(col) -> Column:
    """Days since 1970-01-01, for RANGE frames over calendar days."""
    return F.unix_date(_c(col))


def month_label(col) -> Column:
    """``MM-yyyy``, the published form of a month."""
    return F.date_format(_c(col), "MM-yyyy")
