"""The per-micro-batch best-copy merge on rows built here, batch by batch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from episcope.streaming.revisions import best_copy_counts, read_counts

SCHEMA = "pid string, county string, day date, status string, exported int"


def _d(n: int) -> dt.date:
    return dt.date(2021, 1, n)


def _counts(spark, root):
    return sorted((r.county, r.day, r.kept, r.pos) for r in read_counts(spark, root).collect())


def _sink(root):
    return best_copy_counts(root, "pid", ["day", "exported"], ["county", "day"],
                            {"pos": F.col("status") == "positive"},
                            counts_when=F.col("day").isNotNull())


def test_late_better_copy_moves_the_count_and_replays_are_idempotent(spark, scratch):
    root = os.path.join(scratch, "t")
    sink = _sink(root)
    b0 = spark.createDataFrame([
        ("a", "X", _d(5), "positive", 1),
        ("b", "X", _d(5), "negative", 1),
        ("c", "Y", None, "positive", 1),       # no date: kept in state, not counted
        ("d", "Y", _d(7), "positive", 1),
        ("d", "Y", _d(7), "positive", 1),      # exact resend in the same batch
    ], SCHEMA)
    sink(b0, 0)
    assert _counts(spark, root) == [("X", _d(5), 2, 1), ("Y", _d(7), 1, 1)]

    b1 = spark.createDataFrame([
        ("a", "X", _d(3), "negative", 2),      # earlier day wins: moves a from day 5 to day 3
        ("b", "X", _d(6), "positive", 2),      # later day loses: nothing changes
        ("c", "Y", _d(9), "positive", 2),      # first dated copy of c
        ("d", "Y", _d(7), "positive", 1),      # resend of the counted copy
    ], SCHEMA)
    sink(b1, 1)
    want = [("X", _d(3), 1, 0), ("X", _d(5), 1, 0), ("Y", _d(7), 1, 1), ("Y", _d(9), 1, 1)]
    assert _counts(spark, root) == want

    sink(b1, 1)                                # batch 1 replayed after a failure
    assert _counts(spark, root) == want


def test_matches_one_batch_rebuild(spark, scratch):
    rows = [(f"p{i % 7}", "XY"[i % 2], _d(1 + (i * 5) % 9) if i % 5 else None,
             "positive" if i % 3 == 0 else None, i % 4) for i in range(40)]
    whole = os.path.join(scratch, "whole")
    _sink(whole)(spark.createDataFrame(rows, SCHEMA), 0)
    split = os.path.join(scratch, "split")
    sink = _sink(split)
    for b in range(4):
        sink(spark.createDataFrame(rows[b::4], SCHEMA), b)
    assert _counts(spark, split) == _counts(spark, whole)
