"""Versioned table sink: partitioned commits round-trip exactly with few files per value."""

from __future__ import annotations

import datetime as dt
import glob
import os

from episcope.sources import tables


def test_partitioned_commit_round_trips_with_bounded_files(spark, scratch):
    day = dt.date(2021, 3, 1)
    rows = [(i, day + dt.timedelta(days=i % 20), f"r{i % 13}") for i in range(2000)]
    rows += [(10_000 + i, day, "hot") for i in range(3000)]       # one date holds most rows
    rows += [(20_000, None, "undated"), (20_001, None, None)]
    df = spark.createDataFrame(rows, "id long, d date, v string").repartition(8)
    path = tables.commit(df, os.path.join(scratch, "t"), partition_by=["d"])
    back = spark.read.parquet(path).select("id", "d", "v")
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    files = glob.glob(os.path.join(path, "d=*", "*.parquet"))
    values = len(glob.glob(os.path.join(path, "d=*")))
    tasks = df.rdd.getNumPartitions()
    assert values == 21
    assert len(files) <= values + spark.sparkContext.defaultParallelism + tasks
    assert tables.read_latest(spark, os.path.join(scratch, "t")).count() == len(rows)
