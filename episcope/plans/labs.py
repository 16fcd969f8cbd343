"""Laboratory indicators: positivity, testing rates, test types, sources, persons.

Two feeds carry testing: the daily rollup (tests per lab, day and test type)
and the line-level result messages.  Rollup series are aggregated to one row
per county and date before any window runs.  Line-level work (person-day
dedup, distinct persons) is a grouped aggregate keyed by person or specimen,
so a submitter or county holding a large share of messages does not
concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import week_start
from ..functions.keys import text_key
from ..functions.numeric import safe_ratio
from ..functions.rules import DIM_TOTAL
from ..operators.aggregate import discrete_quantiles
from ..operators.dedup import keep_first
from ..operators.lookup import (census_table, county_lookup, in_force, match_county,
                                population)
from ..operators.rolling import over_group, rolling
from ..operators.spine import date_range_per_group, densify
from ..sources.feeds import Feeds

COUNTY = ["county"]
TEST_TYPES = {"pcr": "PCR", "serology": "serology", "antigen": "antigen"}
# Source classes of the submitter lookup.
SOURCE_CLASSES = ("laboratory", "point of care")


def rollup_rows(spark: SparkSession, base: str, test_type: str | None = "PCR") -> DataFrame:
    """Lab rollup rows in census counties (census spelling), optionally one test type."""
    f = Feeds(spark, base)
    rows = f.lab_rollup
    if test_type is not None:
        rows = rows.where(F.col("test_type") == test_type)
    return match_county(rows, "county", county_lookup(census_table(f.census_population)))


def pcr_daily(rows: DataFrame, raise_to_positive: bool = True) -> DataFrame:
    """(county, date, tested, positive) per county and rollup date.

    tested sums n_tests over the rows (repeats count each time); positive is
    the largest confirmed-case count reported for the county that day.
    """
    d = rows.groupBy("county", F.col("dateadded").alias("date")).agg(
        F.sum("n_tests").alias("tested"), F.max("total_confirmed_cases").alias("positive"))
    if raise_to_positive:
        d = d.withColumn("tested", F.greatest("tested", "positive"))
    return d


def _population_total(spark: SparkSession, base: str) -> DataFrame:
    census = census_table(Feeds(spark, base).census_population)
    return population(census, DIM_TOTAL, "All")


# ------------------------------------------------------------ rollup series

def pcr_positivity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily PCR tests, confirmed cases, percent positive and a full-window 7-row mean."""
    d = pcr_daily(rollup_rows(spark, base))
    d = d.withColumn("_rank", F.dense_rank().over(Window.partitionBy("county").orderBy("date")))
    d = d.where(F.col("_rank") > 3).drop("_rank")
    d = d.withColumn("percent", safe_ratio("positive", "tested", 100.0, zero=0.0))
    d = d.withColumn("avg7", rolling("percent", "date", COUNTY, 7, "avg", full_only=True))
    return d.select("county", "date", F.col("tested").cast("long"), F.col("positive").cast("long"),
                    "percent", "avg7")


def pcr_positivity_7day(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 7-row PCR positivity per county with the county's axis maximum."""
    d = pcr_daily(rollup_rows(spark, base))
    d = (d.withColumn("tests_7d", rolling("tested", "date", COUNTY, 7, "sum"))
         .withColumn("positive_7d", rolling("positive", "date", COUNTY, 7, "sum"))
         .withColumn("rate", safe_ratio("positive_7d", "tests_7d", 100.0, zero=0.0)))
    d = d.withColumn("axis_max", over_group(F.max("rate"), COUNTY) + F.lit(2.0))
    return d.select("county", "date", F.col("tests_7d").cast("long"),
                    F.col("positive_7d").cast("long"), "rate", "axis_max")


def testing_rates(spark: SparkSession, base: str) -> DataFrame:
    """(county, date, tested, avg7, rate, day_rate): PCR tests per 1,000 residents, mean and daily."""
    d = pcr_daily(rollup_rows(spark, base), raise_to_positive=False)
    d = d.withColumn("avg7", rolling("tested", "date", COUNTY, 7, "avg"))
    d = d.join(_population_total(spark, base), "county")
    return d.select("county", "date", F.col("tested").cast("long"), "avg7",
                    safe_ratio("avg7", "population", 1000.0).alias("rate"),
                    safe_ratio("tested", "population", 1000.0).alias("day_rate"))


def testing_rate_per_1k(spark: SparkSession, base: str) -> DataFrame:
    """Seven-row mean of daily PCR tests per 1,000 residents per county."""
    return testing_rates(spark, base).drop("day_rate")


def diagnostic_tests_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Daily PCR, serology and antigen counts per county, each with a full-window 7-row mean."""
    rows = rollup_rows(spark, base, test_type=None)
    d = rows.groupBy("county", F.col("dateadded").alias("date")).agg(*[
        F.coalesce(F.sum(F.when(F.col("test_type") == t, F.col("n_tests"))), F.lit(0))
        .cast("long").alias(name) for name, t in TEST_TYPES.items()])
    for name in TEST_TYPES:
        d = d.withColumn(f"{name}_avg7", rolling(name, "date", COUNTY, 7, "avg", full_only=True))
    return d.select("county", "date", "pcr", "pcr_avg7", "serology", "serology_avg7",
                    "antigen", "antigen_avg7")


def latest_day_lab_report(spark: SparkSession, base: str) -> DataFrame:
    """Tests by type and confirmed cases on each county's newest rollup date."""
    rows = rollup_rows(spark, base, test_type=None)
    daily = rows.groupBy("county", F.col("dateadded").alias("date")).agg(
        *[F.coalesce(F.sum(F.when(F.col("test_type") == t, F.col("n_tests"))), F.lit(0))
          .cast("long").alias(f"{t.lower()}_tests") for t in ("PCR", "antigen", "serology")],
        F.max("total_confirmed_cases").cast("long").alias("confirmed_cases"))
    newest = daily.withColumn("_last", over_group(F.max("date"), COUNTY)).where(F.col("date") == F.col("_last"))
    return newest.select("county", "date", "pcr_tests", "antigen_tests", "serology_tests",
                      "confirmed_cases")


def drop_first_report_dates(spark: SparkSession, base: str, skip: int = 3) -> DataFrame:
    """Daily PCR totals per county without the county's ``skip`` earliest dates."""
    d = pcr_daily(rollup_rows(spark, base), raise_to_positive=False)
    d = d.withColumn("date_rank", F.dense_rank().over(Window.partitionBy("county").orderBy("date")))
    return d.where(F.col("date_rank") > skip).select(
        "county", "date", F.col("date_rank").cast("int"), F.col("tested").cast("long"))


def lab_rollup_validation(spark: SparkSession, base: str) -> DataFrame:
    """Lab-days of the rollup that break a consistency rule, one row per rule broken.

    Rules: total_mismatch (sum of n_tests over distinct rows differs from a
    reported total), total_varies (reported totals disagree), positive_exceeds
    (n_positive above n_tests), repeated_row (an identical row sent twice).
    """
    rollup = Feeds(spark, base).lab_rollup
    cols = rollup.columns
    copies = rollup.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    day = copies.groupBy("lab_id", F.col("dateadded").alias("date")).agg(
        F.sum("_copies").alias("rows"),
        F.sum("n_tests").alias("_sum_tests"),
        F.min("total_tests").alias("_min_total"), F.max("total_tests").alias("_max_total"),
        F.max((F.col("n_positive") > F.col("n_tests")).cast("int")).alias("_pos_exceeds"),
        F.max("_copies").alias("_max_copies"))
    checks = F.array(
        F.when((F.col("_sum_tests") != F.col("_min_total")) | (F.col("_sum_tests") != F.col("_max_total")),
               F.lit("total_mismatch")),
        F.when(F.col("_min_total") != F.col("_max_total"), F.lit("total_varies")),
        F.when(F.col("_pos_exceeds") == 1, F.lit("positive_exceeds")),
        F.when(F.col("_max_copies") > 1, F.lit("repeated_row")))
    out = day.select("lab_id", "date", "rows", F.explode(F.filter(checks, lambda r: r.isNotNull()))
                     .alias("rule"))
    return out.select("lab_id", "date", "rule", F.col("rows").cast("long"))


# --------------------------------------------------------- line-level tests

def lab_messages(spark: SparkSession, base: str) -> DataFrame:
    """Lab result messages in census counties (census spelling in ``county``)."""
    f = Feeds(spark, base)
    return match_county(f.lab_tests, "county", county_lookup(census_table(f.census_population)))


def submitter_classes(spark: SparkSession, base: str) -> DataFrame:
    """(submitter key, source_class) lookup."""
    src = Feeds(spark, base).submitter_sources
    return src.select(text_key("submitter").alias("_skey"), "source_class")


def person_key() -> list:
    return [text_key("first_name").alias("_fn"), text_key("last_name").alias("_ln"),
            text_key("date_of_birth").alias("_dob")]


def tests_by_source_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily PCR tests per county and submitter source class, one per person and day."""
    msgs = lab_messages(spark, base).where(
        (F.col("test_type") == "PCR") & F.col("resultdate").isNotNull() & (F.col("resultdate") != ""))
    keyed = msgs.select(*person_key(), *msgs.columns)
    per_day = keep_first(keyed, ["_fn", "_ln", "_dob", "dateadded"], ["specimen_id"])
    classed = per_day.withColumn("_skey", text_key("submitter")).join(
        submitter_classes(spark, base), "_skey")
    counts = classed.groupBy("county", F.col("dateadded").alias("date"), "source_class").agg(
        F.count(F.lit(1)).alias("tests"))
    spine = date_range_per_group(classed, "dateadded", COUNTY)
    grid = spine.withColumn("source_class", F.explode(F.array(*[F.lit(c) for c in SOURCE_CLASSES])))
    out = densify(counts, grid, ["county", "source_class"], fill={"tests": 0})
    return out.select("county", "date", "source_class", F.col("tests").cast("long"))


def _weekly_persons(spark: SparkSession, base: str) -> DataFrame:
    msgs = lab_messages(spark, base)
    keyed = msgs.select("county", week_start("dateadded").alias("week"), "specimen_id",
                        F.trim(F.lower("result")).alias("_result"), *person_key())
    return keyed.where(F.col("_fn").isNotNull() & F.col("_ln").isNotNull() & F.col("_dob").isNotNull())


def persons_tested_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Distinct persons, distinct specimens and distinct positive persons per county and week.

    Distinct counts run as two-level aggregates (first per person, then per
    week), so each level combines map-side.
    """
    rows = _weekly_persons(spark, base)
    keys = ["county", "week"]
    persons = (rows.groupBy(*keys, "_fn", "_ln", "_dob")
               .agg(F.max(F.coalesce(F.col("_result") == "positive", F.lit(False)).cast("int"))
                    .alias("_pos"))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("persons"),
                                   F.sum("_pos").alias("positive_persons")))
    tests = (rows.where(F.col("specimen_id").isNotNull()).select(*keys, "specimen_id").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("tests")))
    out = persons.join(tests, keys, "left").na.fill(0, ["tests"])
    return out.select("county", "week", F.col("persons").cast("long"), F.col("tests").cast("long"),
                      F.col("positive_persons").cast("long"))


def persons_tested_weekly_approx(spark: SparkSession, base: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct persons tested per county and week.

    A theta sketch per group keeps up to 2**``log_entries`` hashes, so it is
    exact for smaller groups and within about 1% (one standard error) beyond.
    Sketches merge before the shuffle: persons are never shuffled as keys.
    """
    person = F.concat_ws("\u0001", "_fn", "_ln", "_dob")
    return (_weekly_persons(spark, base).groupBy("county", "week")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(person, log_entries)).cast("long").alias("persons_approx")))


def specimens_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Lab messages in census counties, one per specimen, with the submitter's source class.

    The copy kept per specimen is the smallest row (column by column, nulls
    last); submitters missing from the classification get ``unlisted``.
    """
    one = keep_first(lab_messages(spark, base), ["specimen_id"], [])
    return (one.withColumn("_skey", text_key("submitter"))
            .join(submitter_classes(spark, base), "_skey", "left")
            .withColumn("source_class", F.coalesce("source_class", F.lit("unlisted"))))


def positivity_by_source_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly share of positive results per county, test type and submitter source class."""
    classed = specimens_by_source(spark, base).where(
        F.col("result").isNotNull() & F.col("collectiondate").isNotNull())
    out = classed.groupBy("county", "test_type", "source_class",
                          week_start("collectiondate").alias("week")).agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(text_key("result") == "positive").alias("positives"))
    return out.select("county", "test_type", "source_class", "week",
                      F.col("tests").cast("long"), F.col("positives").cast("long"),
                      (F.col("positives") * F.lit(100.0) / F.col("tests")).alias("pct_positive"))


# Tests arriving more than this many days after collection count as slow.
SLOW_AFTER_DAYS = 7


def lab_turnaround_weekly(spark: SparkSession, base: str,
                          slow_after: int = SLOW_AFTER_DAYS) -> DataFrame:
    """Days from specimen collection to arrival per county, source class and arrival week.

    One test per specimen (resends dropped), specimens without a collection
    date left out.  Exact median and 90th percentile
    (``operators.aggregate.discrete_quantiles``), the maximum, and the number
    and share of tests that took more than ``slow_after`` days.
    """
    t = specimens_by_source(spark, base).where(F.col("collectiondate").isNotNull())
    d = t.select("county", "source_class", week_start("dateadded").alias("week"),
                 F.datediff("dateadded", "collectiondate").alias("days"))
    q = discrete_quantiles(d, ["county", "source_class", "week"], "days",
                           {"median_days": (1, 2), "p90_days": (9, 10)},
                           above={"slow_tests": slow_after})
    return q.select("county", "source_class", "week", F.col("n").cast("long").alias("tests"),
                    F.col("median_days").cast("int"), F.col("p90_days").cast("int"),
                    F.col("max").cast("int").alias("max_days"), F.col("slow_tests").cast("long"),
                    (F.col("slow_tests") * F.lit(100.0) / F.col("n")).alias("slow_pct"))


# ------------------------------------------------------------ submitters

def submitter_source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per submitter: its source class, its tests, and how many came before the class was in force.

    Covers all submitters that sent tests or are listed.  Tests are counted once per
    specimen, which also spreads a submitter with very many messages over all tasks.
    """
    f = Feeds(spark, base)
    name = F.upper(F.trim("submitter"))
    listed = f.submitter_sources.select(name.alias("submitter"), "source_class", "active_from").where(F.col("submitter") != "")
    tests = (f.lab_tests.select(name.alias("submitter"), "specimen_id", "collectiondate")
             .where(F.col("submitter") != "").distinct())
    dated = in_force(tests, listed, "submitter", "active_from", "collectiondate", ["source_class"])
    known = F.col("active_from_first").isNotNull() & F.col("collectiondate").isNotNull()
    specimens = dated.groupBy("submitter", "specimen_id").agg(
        F.max((known & F.col("source_class").isNotNull()).cast("int")).alias("in_force"),
        F.max((known & F.col("source_class").isNull()).cast("int")).alias("too_early"),
        F.min("collectiondate").alias("first_test"), F.max("collectiondate").alias("last_test"))
    counts = specimens.groupBy("submitter").agg(
        F.count("specimen_id").alias("tests"), F.sum("in_force").alias("in_force"), F.sum("too_early").alias("too_early"),
        F.min("first_test").alias("first_test"), F.max("last_test").alias("last_test"))
    source = listed.groupBy("submitter").agg(F.min(F.struct("active_from", "source_class")).alias("s"))
    return (source.join(counts, "submitter", "full").na.fill(0, ["tests", "in_force", "too_early"])
            .select("submitter", "s.source_class", "s.active_from", "tests", "in_force", "too_early", "first_test", "last_test"))


# ------------------------------------------------------------ trailing persons

#: Size of a day's sketch as a power of two: estimates then differ by 0.8 % as a rule.
SKETCH = 14


def persons_tested_7day_approx(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """About how many different persons were tested, and found positive, in the trailing seven days.

    Persons can't be added up over days, but sketches can: each message goes into
    the sketch of its county and day once, and a day's estimate comes from the
    union of the sketches of its window.
    """
    f = Feeds(spark, base)
    rows = match_county(f.lab_tests, "county", county_lookup(census_table(f.census_population)))
    person = F.concat(*(F.concat(text_key(c), F.lit("\n")) for c in ("first_name", "last_name", "date_of_birth")))
    known = rows.where(person.isNotNull()).select(
        "county", F.col("dateadded").alias("date"), F.xxhash64(person).alias("person"),
        (text_key("result") == "positive").alias("positive"))
    daily = known.groupBy("county", "date").agg(
        F.hll_sketch_agg("person", SKETCH).alias("persons"),
        F.hll_sketch_agg(F.when(F.col("positive"), F.col("person")), SKETCH).alias("positives"))
    windows = daily.withColumn("date", F.explode(F.sequence("date", F.date_add("date", days - 1))))
    trailing = windows.groupBy("county", "date").agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in ("persons", "positives")))
    return densify(trailing, date_range_per_group(daily, "date", COUNTY), COUNTY, fill={"persons": 0.0, "positives": 0.0}).select(
        "county", "date", "persons", "positives")
