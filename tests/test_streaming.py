"""Streams fed export by export, stopped and resumed, equal the batch answer."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

import compare
from episcope.plans.sql import reference_sql
from episcope.sources.feeds import Feeds
from episcope.streaming import feeds as streams


def _split(src: str, out: str, column: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files cut on ``column`` order, newest rows last."""
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[(column, "ascending")])
    table = table.take(order)
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out, f"export_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _deal(src: str, out: str, column: str, parts: int) -> None:
    """Deal rows sorted on ``column`` round-robin into ``parts`` files, so copies of a row part ways."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))
    os.makedirs(out, exist_ok=True)
    for i in range(parts):
        idx = list(range(i, table.num_rows, parts))
        pq.write_table(table.take(idx), os.path.join(out, f"export_{i:03d}.parquet"))


def test_case_stream_resumes_and_revises(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    files = _split(os.path.join(sf001, "case_reports.parquet"), os.path.join(scratch, "all"),
                   "exported_at", 6)
    os.makedirs(folder)
    census = Feeds(spark, sf001).census_population
    root = os.path.join(scratch, "out")
    for f in files[:3]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    streams.run_case_stream(spark, folder, census, root, max_files=1)
    for f in files[3:]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    got = streams.run_case_stream(spark, folder, census, root, max_files=1).toPandas()
    want = compare.duck(sf001, reference_sql("case_stream_daily_counts"))
    assert compare.diff(got, want) is None, compare.diff(got, want)


def test_lab_stream_counts_each_specimen_once(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    _deal(os.path.join(sf001, "lab_tests.parquet"), folder, "specimen_id", 4)
    census = Feeds(spark, sf001).census_population
    got = streams.run_lab_stream(spark, folder, census, os.path.join(scratch, "out"),
                                 max_files=1).toPandas()
    want = compare.duck(sf001, reference_sql("lab_stream_daily_counts"))
    assert compare.diff(got, want) is None, compare.diff(got, want)


def test_dose_stream_drops_repeats_across_batches(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    _deal(os.path.join(sf001, "immunizations.parquet"), folder, "patient_id", 3)
    census = Feeds(spark, sf001).census_population
    got = streams.run_dose_stream(spark, folder, census, os.path.join(scratch, "out"),
                                  max_files=1).toPandas()
    want = compare.duck(sf001, reference_sql("immunization_stream_coverage"))
    assert compare.diff(got, want) is None, compare.diff(got, want)
