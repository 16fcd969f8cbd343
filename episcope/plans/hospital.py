"""Hospital census indicators: daily occupancy, alert level, per-facility series.

The census sheet export has one row per facility and day with text dates.
Rows are made exact-once, dates parsed strictly, and each facility-day
reduced to one row (highest occupancy first) by a map-side-combined
aggregate.  Per-facility gap filling runs as windows partitioned by facility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_us_date, week_start
from ..functions.numeric import fixed_decimals, safe_ratio
from ..functions.rules import OCCUPANCY_RULES, classify
from ..operators.dedup import desc, distinct_rows, keep_first
from ..operators.rolling import carry_forward, fill_gaps
from ..operators.spine import date_range_per_group, densify
from ..sources.feeds import Feeds

COUNTS = ["icu", "vent", "incub_24", "covid_pac", "covid_pac_trans", "total_beds_occ"]
FACILITY = ["facility_id"]


def facility_days(census: DataFrame) -> DataFrame:
    """One row per facility and parsed date, with the raw columns and ``day``.

    Exact repeats collapse first; rows whose date text is not ``M/d/yyyy``
    are dropped.  Among remaining rows of one facility-day the one with the
    largest total_beds_occ, then largest covid_pac (nulls last), then the
    smallest remaining columns is kept.
    """
    rows = distinct_rows(census).withColumn("day", parse_us_date("date")).where(
        F.col("day").isNotNull())
    return keep_first(rows, ["facility_id", "day"], [desc("total_beds_occ"), desc("covid_pac")])


def unparsable_census_dates(spark: SparkSession, base: str) -> DataFrame:
    """Date texts of the hospital census that are not dates, with the rows left out because of them."""
    rows = distinct_rows(Feeds(spark, base).hospital_census).where(parse_us_date("date").isNull())
    return rows.groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))


def occupancy_by_day(days: DataFrame) -> DataFrame:
    """Daily totals over reporting facilities with the bed occupancy percentage."""
    reported = F.col("total_beds_occ").isNotNull()
    d = days.groupBy(F.col("day").alias("date")).agg(
        F.count(F.lit(1)).alias("facilities"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("covid_pac", "icu", "vent", "total_beds_occ")],
        F.coalesce(F.sum(F.when(reported, F.col("licensed_beds"))), F.lit(0)).cast("long")
        .alias("licensed_beds"))
    return d.withColumn("occupancy_pct", safe_ratio("total_beds_occ", "licensed_beds", 100.0))


def hospital_occupancy_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily COVID inpatients, ICU, ventilators and bed occupancy over all facilities."""
    d = occupancy_by_day(facility_days(Feeds(spark, base).hospital_census))
    return d.select("date", F.col("facilities").cast("long"), "covid_pac", "icu", "vent",
                    "total_beds_occ", "licensed_beds", "occupancy_pct")


def hospital_occupancy_alert(spark: SparkSession, base: str) -> DataFrame:
    """Alert level of the newest day with a bed occupancy percentage."""
    d = occupancy_by_day(facility_days(Feeds(spark, base).hospital_census))
    last = d.where(F.col("occupancy_pct").isNotNull()).orderBy(F.col("date").desc()).limit(1)
    return last.select("date", "occupancy_pct",
                       fixed_decimals("occupancy_pct", 1).alias("metric"),
                       classify("occupancy_pct", OCCUPANCY_RULES).alias("status"))


def facility_census_filled(spark: SparkSession, base: str) -> DataFrame:
    """Per-facility daily census on a gap-free calendar, counts carried forward."""
    days = facility_days(Feeds(spark, base).hospital_census).withColumnRenamed("day", "d")
    cols = ["covid_pac", "icu", "vent", "total_beds_occ"]
    kept = days.select("facility_id", F.col("d").alias("date"), *cols,
                       F.lit(True).alias("reported"))
    spine = date_range_per_group(kept, "date", FACILITY)
    dense = densify(kept, spine, FACILITY, fill={"reported": False})
    return dense.select("facility_id", "date",
                        *[carry_forward(c, "date", FACILITY).cast("int").alias(c) for c in cols],
                        "reported")


def facility_census_backfilled(spark: SparkSession, base: str) -> DataFrame:
    """Per-facility census on reported dates; gaps carried forward, leading gaps back-filled."""
    days = facility_days(Feeds(spark, base).hospital_census)
    return days.select("facility_id", F.col("day").alias("date"),
                       *[fill_gaps(c, "day", FACILITY).cast("int").alias(c)
                         for c in ("covid_pac", "total_beds_occ")])


def hospital_admissions_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly new COVID and ICU admissions per facility, and over all (null facility).

    An admission is a rise of a facility's count over its last known one; falls
    and first values add nothing.
    """
    days = facility_days(Feeds(spark, base).hospital_census).where(F.col("facility_id").isNotNull())
    earlier = Window.partitionBy("facility_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def rise(count: str) -> F.Column:
        return F.greatest(F.lit(0), F.col(count) - F.last(count, ignorenulls=True).over(earlier))

    rises = days.select(F.col("facility_id").cast("long"), week_start("day").alias("week"),
                        rise("covid_pac").alias("patients"), rise("icu").alias("icu"))
    return rises.groupingSets([["facility_id", "week"], ["week"]], "facility_id", "week").agg(
        F.sum("patients").cast("long").alias("admissions"), F.sum("icu").cast("long").alias("icu_admissions"))
