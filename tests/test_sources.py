"""Feed readers: CSV exports read with the declared schemas round-trip exactly."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from episcope.sources.feeds import read_csv_feed, read_feed
from episcope.sources.tables import read_latest


def _odd_or_small() -> str:
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return odd if os.path.isdir(odd) else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("feed,line_sep", [("hospital_census", "\r"), ("case_reports", None),
                                           ("outbreaks", None)])
def test_csv_export_round_trips(spark, scratch, feed, line_sep):
    base = _odd_or_small()
    want = read_feed(spark, base, feed)
    path = os.path.join(scratch, feed)
    writer = (want.write.option("header", True).option("nullValue", "NA")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if line_sep:
        writer = writer.option("lineSep", line_sep)
    writer.csv(path)
    got = read_csv_feed(spark, path, feed, line_sep=line_sep)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
