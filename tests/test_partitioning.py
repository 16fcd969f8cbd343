"""Results do not depend on how the input is split or how many shuffle partitions run."""

from __future__ import annotations

import os

import pytest

import compare
from episcope.plans import cases, labs, vaccines

QUERIES = [cases.case_daily_counts, cases.incidence_7day_per_100k, cases.top_counties_by_incidence,
           cases.case_reporting_delay, labs.tests_by_source_daily, labs.lab_turnaround_weekly,
           vaccines.first_dose_only_persons, vaccines.coverage_time_series_by_age]

LAYOUTS = [{"spark.sql.shuffle.partitions": "8", "spark.sql.files.maxPartitionBytes": "134217728"},
           {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxPartitionBytes": "65536",
            "spark.sql.files.openCostInBytes": "4096"}]


def _run(spark, query, base, conf):
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return query(spark, base).toPandas()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_under_other_partitioning(spark, query):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(base):
        base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    first, second = (_run(spark, query, base, conf) for conf in LAYOUTS)
    assert len(first) > 0
    assert compare.diff(first, second) is None, compare.diff(first, second)
