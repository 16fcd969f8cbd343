"""Person-level case table kept current by merging each new export.

The table holds, per profileid, the chosen report (earliest report date,
earliest export, then the rest of the row), the number of distinct reports
seen and the latest export time.  A side table of seen row keys makes a
merge idempotent: rows already seen add nothing, so re-merging a batch or
resuming after a failed run gives the same table as a full rebuild, in any
batch order.  Both tables are split by person, and a merge writes only the
buckets that it changes, as one new version: a run that dies half way leaves
the previous version in force.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions.keys import row_hash
from ..operators.dedup import keep_first
from ..operators.lookup import census_table, county_lookup, match_county
from ..sources.buckets import KeyedTable
from ..sources.feeds import Feeds
from ..sources.schemas import CASE_REPORTS
from .ingest import output_root

RAW = [f.name for f in CASE_REPORTS.fields]
PERSONS = StructType([*CASE_REPORTS.fields, StructField("reports", LongType()), StructField("last_exported_at", TimestampType())])
SEEN = StructType([StructField("profileid", StringType()), StructField("row_key", StringType())])


def merge_case_batch(spark: SparkSession, batch: DataFrame, root: str, tag: str = "") -> str:
    """Merge one export batch into the person table at ``root``; returns the version in force.

    Only the buckets of persons with rows not seen before are read and written.  A
    batch whose rows have all been merged before changes nothing, and the current
    version stays in force.
    """
    table = KeyedTable(spark, root, "profileid")
    keyed = batch.select(*RAW).withColumn("row_key", row_hash(RAW)).dropDuplicates(["profileid", "row_key"])
    seen = table.read("seen", SEEN, table.touched(batch))
    new = keyed.join(seen, ["profileid", "row_key"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        buckets = table.touched(new)
        if table.path and not buckets:
            return table.path
        return _commit_merge(table, buckets, new, tag)
    finally:
        new.unpersist()


def _commit_merge(table: KeyedTable, buckets: list[int], new: DataFrame, tag: str) -> str:
    """Fold the batch's unseen rows into their buckets of the person and seen-row tables; commit both."""
    persons, seen = table.read("persons", PERSONS, buckets), table.read("seen", SEEN, buckets)
    stats = new.groupBy("profileid").agg(F.count(F.lit(1)).alias("_n"),
                                         F.max("exported_at").alias("_last"))
    affected = persons.join(stats.select("profileid"), "profileid", "left_semi")
    candidates = new.select(*RAW).unionByName(affected.select(*RAW))
    best = keep_first(candidates, ["profileid"], ["reporteddate", "exported_at"])
    old = affected.select("profileid", F.col("reports").alias("_r0"),
                          F.col("last_exported_at").alias("_l0"))
    updated = (best.join(stats, "profileid").join(old, "profileid", "left")
               .withColumn("reports", F.coalesce("_r0", F.lit(0)) + F.col("_n"))
               .withColumn("last_exported_at", F.greatest("_l0", "_last"))
               .select(*RAW, "reports", "last_exported_at"))
    kept = persons.join(stats.select("profileid"), "profileid", "left_anti")
    return table.commit({"persons": kept.unionByName(updated),
                         "seen": seen.unionByName(new.select("profileid", "row_key"))}, buckets, tag)


def person_table(spark: SparkSession, root: str, census: DataFrame) -> DataFrame:
    """The current person table with the canonical county of the chosen report."""
    persons = KeyedTable(spark, root, "profileid").read("persons", PERSONS)
    m = match_county(persons, "county", county_lookup(census_table(census)), keep_unmatched=True)
    return m.select("profileid", "reporteddate", "casestatus", "county", "outcome", "deathdate",
                    "exported_at", F.col("reports").cast("long"), "last_exported_at")


def case_person_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the case export under ``base`` into the person table and return the table."""
    root = root or output_root(spark, base, "case_person_upsert")
    f = Feeds(spark, base)
    merge_case_batch(spark, f.case_reports, root, tag="case_reports")
    return person_table(spark, root, f.census_population)
