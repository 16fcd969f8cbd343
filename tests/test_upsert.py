"""Merging exports in any order, some twice, equals a full rebuild."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import compare
from episcope.plans import upsert
from episcope.plans.sql import reference_sql
from episcope.sources import tables
from episcope.sources.feeds import Feeds


def test_batches_any_order_with_repeats_equal_rebuild(spark, sf001, scratch):
    f = Feeds(spark, sf001)
    cases = f.case_reports.withColumn("_m", F.date_format("exported_at", "yyyy-MM"))
    months = sorted(r._m for r in cases.select("_m").distinct().collect())
    order = months[:]
    random.Random(7).shuffle(order)
    order.insert(3, order[0])
    root = os.path.join(scratch, "persons")
    for i, m in enumerate(order):
        upsert.merge_case_batch(spark, cases.where(F.col("_m") == m).drop("_m"), root, tag=f"{i:04d}")
    # a merge that died before publishing leaves an orphan folder readers ignore
    f.case_reports.limit(5).write.parquet(os.path.join(root, "v0-orphan", "persons"))
    got = upsert.person_table(spark, root, f.census_population).toPandas()
    want = compare.duck(sf001, reference_sql("case_person_upsert"))
    assert compare.diff(got, want) is None, compare.diff(got, want)
    assert tables.latest_path(spark, root).startswith(root)


def test_remerging_a_batch_keeps_the_version(spark, sf001, scratch):
    cases = Feeds(spark, sf001).case_reports
    root = os.path.join(scratch, "persons")
    first = upsert.merge_case_batch(spark, cases, root, tag="a")
    again = upsert.merge_case_batch(spark, cases, root, tag="a")
    assert again == first
    assert tables.manifest(spark, root).count() == 1


def test_a_small_merge_writes_only_its_own_buckets(spark, sf001, scratch):
    cases = Feeds(spark, sf001).case_reports
    root = os.path.join(scratch, "persons")
    late = cases.orderBy("profileid").select("profileid").first()[0]
    first = upsert.merge_case_batch(spark, cases.where(F.col("profileid") != late), root, tag="a")
    second = upsert.merge_case_batch(spark, cases.where(F.col("profileid") == late), root, tag="b")
    written = [{name for name in os.listdir(f"{version}/persons") if name.startswith("bucket=")} for version in (first, second)]
    assert len(written[0]) == 32 and len(written[1]) == 1
    got = upsert.person_table(spark, root, Feeds(spark, sf001).census_population).toPandas()
    assert compare.diff(got, compare.duck(sf001, reference_sql("case_person_upsert"))) is None
