"""State survives failed reads, keys keep microseconds, and odd numbers do not end a job."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from episcope.functions.numeric import signif
from episcope.plans import publication, upsert
from episcope.sources import tables
from episcope.sources.schemas import CASE_REPORTS
from episcope.streaming import feeds as streams


def reports(spark, times):
    """Made-up reports of one person, one per export time."""
    fields = CASE_REPORTS.fieldNames()
    row = {name: None for name in fields} | {"profileid": "p1", "casestatus": "confirmed"}
    return spark.createDataFrame([tuple((row | {"exported_at": t})[f] for f in fields) for t in times], CASE_REPORTS)


def test_failed_manifest_read_raises_and_keeps_the_version(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "persons")
    day = datetime(2021, 1, 1)
    first = upsert.merge_case_batch(spark, reports(spark, [day]), root)

    def broken(*args):
        raise OSError("storage is away")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "manifest", broken)
        with pytest.raises(OSError):
            upsert.merge_case_batch(spark, reports(spark, [day + timedelta(1)]), root)
    assert tables.latest_path(spark, root) == first
    assert tables.latest_path(spark, os.path.join(scratch, "nothing")) is None


def test_reports_a_microsecond_apart_are_two(spark, scratch):
    root = os.path.join(scratch, "persons")
    early = datetime(2021, 1, 1, 8, 0, 0, 1000)
    late = early + timedelta(microseconds=1)
    path = upsert.merge_case_batch(spark, reports(spark, [late, early, early]), root)
    person = spark.read.parquet(f"{path}/persons").first()
    assert person.reports == 2 and person.last_exported_at == late


def test_stream_reads_a_feed_in_part_files(spark, scratch, sf001):
    folder, census = os.path.join(scratch, "in"), spark.read.parquet(f"{sf001}/census_population.parquet")
    cases = spark.read.parquet(f"{sf001}/case_reports.parquet")
    cases.repartition(3).write.parquet(f"{folder}/case_reports.parquet")
    parts = streams.run_case_stream(spark, streams.feed_path(folder, "case_reports"), census, f"{scratch}/a")
    whole = streams.run_case_stream(spark, streams.feed_path(sf001, "case_reports"), census, f"{scratch}/b")
    assert whole.count() > 0
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_three_digits_at_any_size(spark):
    values = [1.2345e15, 987654321012345.0, 0.00012345, -71.65, 0.0, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(signif("x")).collect()]
    assert got == [1.23e15, 9.88e14, 0.000123, -71.7, 0.0, None]


def test_translated_copy_is_newest_first(spark):
    rows = [(f"2021-01-{d:02d}", "Female" if d % 2 else "other") for d in range(1, 29)]
    labels = spark.createDataFrame([("Female", "Mujer"), ("Date", "Fecha")], "term string, translation string")
    table = spark.createDataFrame(rows, "date string, sex string").repartition(5)
    out = publication.translate_table(table, labels, ["sex"]).collect()
    assert [r.Fecha for r in out] == sorted((d for d, _ in rows), reverse=True)
    assert {r.Sex for r in out} == {"Mujer", "other"}
