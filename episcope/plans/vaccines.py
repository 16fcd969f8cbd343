"""Vaccine indicators: dose ladders, coverage levels, trends, groups and places.

Doses are first made exact-once (identical registry rows collapse), then
matched to census counties by the patient's county text.  Coverage divides by
census denominators read from a size-checked lookup.  Per-person work
(first-dose-only persons, surplus doses) is a grouped aggregate by person;
cumulative series are windows over per-county daily counts, so their size is
bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import day_number, month_start, parse_mdy_padded
from ..functions.keys import five_digit_zip, text_key
from ..functions.numeric import safe_ratio, shortest_decimal, signif
from ..functions.rules import (COVERAGE_RULES, DIM_AGE_GROUP, DIM_RACE, DIM_ZIP, JSN,
                               MRNA_PRODUCTS, PRODUCTS, classify, completes_series,
                               race_group3, vaccine_age_group)
from ..operators.aggregate import LADDER, dose_counts, dose_ladder, with_ladder
from ..operators.dedup import distinct_rows
from ..operators.lookup import (census_table, county_lookup,
                                eligible_population, match_county, population)
from ..operators.prefix import running_totals
from ..operators.rolling import cumulative, latest_n, over_group, position, rolling
from ..operators.spine import date_range_per_group, densify
from ..sources.feeds import Feeds
from ..sources.schemas import IMMUNIZATIONS
from ..sources.tables import staged

COUNTY = ["county"]
# What the published tables read of a dose.  They share these columns, so that a publication run removes repeats once.
PUBLISHED_COLUMNS = ["vaccination_date", "dosage_num", "vaccination_code", "age_at_1stvaccination", "race_ethnicity",
                     "patient_county", "zip_code", "patient_city"]


def kept_doses(immunizations: DataFrame, census: DataFrame, dated: bool = False,
               columns: Sequence[str] = PUBLISHED_COLUMNS) -> DataFrame:
    """Registry rows once each, in census counties, with the parsed ``vdate``.

    ``county`` is the census spelling matched from ``patient_county``
    (trimmed, ignoring case, without a trailing ' county').  With ``dated``
    rows whose vaccination date does not parse are dropped.  ``columns`` are those
    kept of the registry.
    """
    d = match_county(distinct_rows(immunizations, columns), "patient_county",
                     county_lookup(census_table(census)), strip_county_suffix=True)
    d = d.withColumn("vdate", parse_mdy_padded("vaccination_date"))
    return d.where(F.col("vdate").isNotNull()) if dated else d


def _load(spark: SparkSession, base: str, dated: bool = False, columns: Sequence[str] = PUBLISHED_COLUMNS):
    f = Feeds(spark, base)
    census = census_table(f.census_population)
    return census, kept_doses(f.immunizations, census, dated, columns)


def _eligible(census: DataFrame) -> DataFrame:
    return eligible_population(census)


def _pct3(num, den) -> F.Column:
    return signif(safe_ratio(num, den, 100.0))


# -------------------------------------------------------------- dose ladder

def vaccine_dose_ladder_summary(spark: SparkSession, base: str) -> DataFrame:
    """Doses by product and dose number per county with full/partial/at-least-one coverage."""
    census, doses = _load(spark, base)
    lad = dose_ladder(doses, COUNTY).join(_eligible(census), "county", "left")
    lad = (lad.withColumn("full_pct", safe_ratio("full", "eligible", 100.0))
           .withColumn("partial_pct", safe_ratio("partial", "eligible", 100.0))
           .withColumn("atleast1_pct", F.col("partial_pct") + F.col("full_pct")))
    return lad.select("county", *[F.col(c).cast("long") for c in (*LADDER, "doses", "full", "partial")],
                      "full_pct", "partial_pct", "atleast1_pct")


def vaccine_coverage_levels(spark: SparkSession, base: str) -> DataFrame:
    """Fully, partially and at-least-once vaccinated persons per county, with display text."""
    census, doses = _load(spark, base)
    lad = dose_ladder(doses, COUNTY).join(_eligible(census), "county", "left")
    long = lad.select("county", "eligible", F.explode(F.array(
        F.struct(F.lit("Fully Vaccinated").alias("level"), F.col("full").alias("persons")),
        F.struct(F.lit("Partially Vaccinated").alias("level"), F.col("partial").alias("persons")),
        F.struct(F.lit("At least 1 dose").alias("level"),
                 (F.col("full") + F.col("partial")).alias("persons")),
    )).alias("l")).select("county", "eligible", "l.*")
    long = long.withColumn("percentage", _pct3("persons", "eligible"))
    display = F.concat(F.col("persons").cast("string"), F.lit(" ("),
                       shortest_decimal("percentage"), F.lit("%)"))
    return long.select("county", "level", F.col("persons").cast("long"), "percentage",
                       display.alias("display"))


def vaccine_coverage_alert(spark: SparkSession, base: str) -> DataFrame:
    """Coverage alert level per census county from the share fully vaccinated."""
    census, doses = _load(spark, base)
    full = doses.groupBy("county").agg(F.count_if(completes_series()).alias("full"))
    out = (census.select("county").distinct().join(full, "county", "left").na.fill(0, ["full"])
           .join(_eligible(census), "county", "left")
           .withColumn("full_pct", _pct3("full", "eligible")))
    return out.select("county", F.col("full").cast("long"), "full_pct",
                      classify("full_pct", COVERAGE_RULES).alias("status"))


# ------------------------------------------------------------ persons

def surplus_dose_patients(spark: SparkSession, base: str) -> DataFrame:
    """Patients with a third or later dose, with their dose history size and dates."""
    doses = distinct_rows(Feeds(spark, base).immunizations, ["patient_id", "dosage_num", "vaccination_date"]).withColumn(
        "vdate", parse_mdy_padded("vaccination_date"))
    per = doses.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("doses"), F.max("dosage_num").alias("max_dose"),
        F.min("vdate").alias("first_date"), F.max("vdate").alias("last_date"),
        F.max((F.col("dosage_num") >= 3).cast("int")).alias("_surplus"))
    return per.where(F.col("_surplus") == 1).select(
        "patient_id", F.col("doses").cast("long"), F.col("max_dose").cast("int"),
        "first_date", "last_date")


def first_dose_only_persons(spark: SparkSession, base: str) -> DataFrame:
    """Persons with a first mRNA dose and no completing dose, per county.

    One grouped pass per (county, person) records whether a first mRNA dose
    and a completing dose exist, so no anti-join over the feed is needed.
    """
    _, doses = _load(spark, base, columns=["patient_first_name", "patient_last_name", "patient_dob", "patient_county",
                                           "vaccination_date", "vaccination_code", "dosage_num"])
    first = F.col("vaccination_code").isin(*MRNA_PRODUCTS) & (F.col("dosage_num") == 1)
    per = doses.groupBy("county", text_key("patient_first_name").alias("first_name"),
                        text_key("patient_last_name").alias("last_name"),
                        text_key("patient_dob").alias("dob")).agg(
        F.max(first.cast("int")).alias("_first"),
        F.max(completes_series().cast("int")).alias("_done"),
        F.min(F.when(first, F.col("vdate"))).alias("first_date"))
    return per.where((F.col("_first") == 1) & (F.col("_done") == 0)).select(
        "county", "first_name", "last_name", "dob", "first_date")


# ------------------------------------------------------------ clinics

def clinic_daily_doses_last7(spark: SparkSession, base: str) -> DataFrame:
    """Doses, completions and first doses per clinic on its seven latest vaccination days."""
    read = ["clinic_id", "clinic_desc", "vaccination_date", "vaccination_code", "dosage_num"]
    doses = (distinct_rows(Feeds(spark, base).immunizations, read)
             .withColumn("vdate", parse_mdy_padded("vaccination_date"))
             .where(F.col("vdate").isNotNull()))
    first = F.col("vaccination_code").isin(*MRNA_PRODUCTS) & (F.col("dosage_num") == 1)
    daily = doses.groupBy("clinic_id", F.col("vdate").alias("date")).agg(
        F.count(F.lit(1)).alias("doses"), F.count_if(completes_series()).alias("full"),
        F.count_if(first).alias("first_doses"), F.min("clinic_desc").alias("_desc"))
    daily = daily.withColumn("clinic_desc", F.min("_desc").over(Window.partitionBy("clinic_id")))
    last = latest_n(daily, "date", 7, ["clinic_id"])
    return last.select("clinic_id", "clinic_desc", "date", F.col("doses").cast("long"),
                       F.col("full").cast("long"), F.col("first_doses").cast("long"))


def top_clinics_by_month(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` clinics giving the most doses each month, with their share of the month."""
    doses = (distinct_rows(Feeds(spark, base).immunizations, ["clinic_id", "vaccination_date"])
             .withColumn("vdate", parse_mdy_padded("vaccination_date"))
             .where(F.col("vdate").isNotNull()))
    monthly = doses.groupBy(month_start("vdate").alias("month"), "clinic_id").agg(
        F.count(F.lit(1)).alias("doses"))
    # the month's total is its own aggregate, so that each partition can drop all but its best n before the rank
    totals = monthly.groupBy("month").agg(F.sum("doses").alias("_total"))
    best = monthly.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(
        F.col("doses").desc(), F.col("clinic_id").asc()))).where(F.col("rank") <= n)
    ranked = best.join(totals, "month").withColumn("share_pct", F.col("doses") * F.lit(100.0) / F.col("_total"))
    return ranked.select(
        "month", F.col("rank").cast("int"), "clinic_id", F.col("doses").cast("long"), "share_pct")


def first_dose_age_quantiles_approx(spark: SparkSession, base: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of age at first vaccination per county and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/accuracy of the group size) and merges sketches map-side.
    """
    _, doses = _load(spark, base, dated=True)
    rows = doses.where((F.col("dosage_num") == 1) & F.col("age_at_1stvaccination").isNotNull())
    q = rows.groupBy("county", month_start("vdate").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age_at_1stvaccination", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("county", "month", F.col("n").cast("long"),
                    F.col("q")[0].cast("int").alias("q25"), F.col("q")[1].cast("int").alias("q50"),
                    F.col("q")[2].cast("int").alias("q75"))


# ------------------------------------------------------------ time series

def _daily_ladder(doses: DataFrame, keys: list[str]) -> DataFrame:
    return with_ladder(doses.groupBy(*keys, F.col("vdate").alias("date")).agg(*dose_counts()))


def vaccine_coverage_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily cumulative full and partial coverage per county."""
    census, doses = _load(spark, base, dated=True)
    d = _daily_ladder(doses, COUNTY)
    d = (d.withColumn("full_cum", cumulative("full", "date", COUNTY))
         .withColumn("partial_cum", cumulative("partial", "date", COUNTY))
         .join(_eligible(census), "county", "left"))
    return d.select("county", "date", F.col("full_cum").cast("long"),
                    F.col("partial_cum").cast("long"),
                    safe_ratio("full_cum", "eligible", 100.0).alias("full_pct"),
                    safe_ratio("partial_cum", "eligible", 100.0).alias("partial_pct"))


def _completions() -> F.Column:
    """Completing dose for the completion series: mRNA dose 2 or any single-dose product dose."""
    return ((F.col("vaccination_code").isin(*MRNA_PRODUCTS) & (F.col("dosage_num") == 2))
            | (F.col("vaccination_code") == JSN))


def daily_completion_cumulative(spark: SparkSession, base: str) -> DataFrame:
    """Completed vaccinations per county and day with running total and coverage."""
    census, doses = _load(spark, base, dated=True)
    d = (doses.where(_completions()).groupBy("county", F.col("vdate").alias("date"))
         .agg(F.count(F.lit(1)).alias("completed")))
    d = (d.withColumn("completed_cum", cumulative("completed", "date", COUNTY))
         .join(_eligible(census), "county", "left"))
    return d.select("county", "date", F.col("completed").cast("long"),
                    F.col("completed_cum").cast("long"),
                    safe_ratio("completed_cum", "eligible", 100.0).alias("pct"))


def monthly_completion_cumulative(spark: SparkSession, base: str) -> DataFrame:
    """Completed vaccinations per county by month end, cumulative, with coverage."""
    census, doses = _load(spark, base, dated=True)
    d = (doses.where(_completions()).groupBy("county", month_start("vdate").alias("month"))
         .agg(F.count(F.lit(1)).alias("completed")))
    d = (d.withColumn("completed_cum", cumulative("completed", "month", COUNTY))
         .join(_eligible(census), "county", "left"))
    return d.select("county", "month", F.col("completed").cast("long"),
                    F.col("completed_cum").cast("long"),
                    safe_ratio("completed_cum", "eligible", 100.0).alias("pct"))


def monthly_dose_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Total, median, max, min and mean of daily dose counts per county and month."""
    _, doses = _load(spark, base, dated=True, columns=["patient_county", "vaccination_date"])
    daily = doses.groupBy("county", F.col("vdate").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    m = daily.groupBy("county", month_start("date").alias("month")).agg(
        F.sum("n").alias("total"), F.median("n").cast("double").alias("median_daily"),
        F.max("n").alias("max_daily"), F.min("n").alias("min_daily"),
        F.avg("n").alias("mean_daily"), F.count(F.lit(1)).alias("days"))
    return m.select("county", "month", F.col("total").cast("long"), "median_daily",
                    F.col("max_daily").cast("long"), F.col("min_daily").cast("long"),
                    "mean_daily", F.col("days").cast("long"))


def weekly_dose_blocks(spark: SparkSession, base: str, skip: int = 35, size: int = 7) -> DataFrame:
    """Dose totals over consecutive blocks of ``size`` vaccination days after the first ``skip``."""
    _, doses = _load(spark, base, dated=True, columns=["patient_county", "vaccination_date"])
    daily = doses.groupBy("county", F.col("vdate").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    daily = daily.withColumn("_pos", position("date", COUNTY)).where(F.col("_pos") > skip)
    daily = daily.withColumn("block", F.floor((F.col("_pos") - skip - 1) / size).cast("int") + 1)
    b = daily.groupBy("county", "block").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("n").alias("doses"), F.count(F.lit(1)).alias("_days"))
    return b.where(F.col("_days") == size).select(
        "county", "block", "first_date", "last_date", F.col("doses").cast("long"))


def doses_by_product_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily doses per county, product and dose number."""
    _, doses = _load(spark, base, dated=True)
    d = doses.where(F.col("vaccination_code").isin(*PRODUCTS)).groupBy(
        "county", F.col("vdate").alias("date"), "vaccination_code", "dosage_num").agg(
        F.count(F.lit(1)).alias("doses"))
    return d.select("county", "date", "vaccination_code", F.col("dosage_num").cast("int"),
                    F.col("doses").cast("long"))


# ------------------------------------------------------------ groups

def _group_ladder(doses: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Ladder counts for every (county, group) row of ``groups``, zeros when no doses."""
    lad = doses.groupBy("county", group).agg(*dose_counts())
    out = groups.join(lad, ["county", group], "left").na.fill(0, list(LADDER))
    return with_ladder(out)


def coverage_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Full and at-least-one-dose coverage per county and vaccine age group."""
    census, doses = _load(spark, base)
    groups = population(census, DIM_AGE_GROUP).withColumnRenamed("category", "age_group")
    d = doses.withColumn("age_group", vaccine_age_group("age_at_1stvaccination"))
    out = _group_ladder(d, groups, "age_group")
    return out.select("county", "age_group", F.col("full").cast("long"),
                      F.col("partial").cast("long"),
                      signif(safe_ratio("full", "population", 100.0, zero=0.0)).alias("full_pct"),
                      signif(safe_ratio(F.col("full") + F.col("partial"), "population", 100.0,
                                        zero=0.0)).alias("atleast1_pct"))


def coverage_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Coverage per county and census race category with shares among the vaccinated."""
    census, doses = _load(spark, base)
    groups = population(census, DIM_RACE).withColumnRenamed("category", "race")
    d = doses.withColumnRenamed("race_ethnicity", "race")
    out = _group_ladder(d, groups, "race")
    w = Window.partitionBy("county")
    out = (out.withColumn("_tot_full", F.sum("full").over(w))
           .withColumn("_tot_partial", F.sum("partial").over(w))
           .withColumn("_tot_pop", F.sum("population").over(w)))
    partial_pct = safe_ratio("partial", "population", 100.0)
    full_pct = safe_ratio("full", "population", 100.0)
    return out.select(
        "county", "race", *[F.col(c).cast("long") for c in LADDER],
        signif(partial_pct).alias("partial_pct"), signif(full_pct).alias("full_pct"),
        signif(partial_pct + full_pct).alias("atleast1_pct"),
        signif(safe_ratio("full", "_tot_full", 100.0, zero=0.0)).alias("share_full"),
        signif(safe_ratio("partial", "_tot_partial", 100.0, zero=0.0)).alias("share_partial"),
        signif(safe_ratio("population", "_tot_pop", 100.0)).alias("census_share"))


def coverage_by_race_3group(spark: SparkSession, base: str) -> DataFrame:
    """Coverage for Hispanic, White non-Hispanic and all other known races per county."""
    census, doses = _load(spark, base)
    groups = (
        census.where(F.col("dimension") == DIM_RACE)
        .withColumn("race_group", race_group3("category")).where(F.col("race_group").isNotNull())
        .groupBy("county", "race_group").agg(F.sum("population").alias("population")))
    d = doses.withColumn("race_group", race_group3("race_ethnicity"))
    out = _group_ladder(d, groups, "race_group")
    return out.select("county", "race_group", F.col("full").cast("long"),
                      F.col("partial").cast("long"),
                      _pct3("full", "population").alias("full_pct"),
                      _pct3(F.col("full") + F.col("partial"), "population").alias("atleast1_pct"))


def coverage_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Full vaccination count and adult coverage per census postal code, with the main town."""
    f = Feeds(spark, base)
    census = census_table(f.census_population)
    zips = (census.where(F.col("dimension") == DIM_ZIP)
                             .select(F.col("category").alias("zip"), "population"))
    doses = distinct_rows(f.immunizations, PUBLISHED_COLUMNS).withColumn("zip", five_digit_zip("zip_code")).where(
        F.col("zip").isNotNull())
    by_town = doses.groupBy("zip", "patient_city").agg(*dose_counts(), F.count(F.lit(1)).alias("_n"))
    # the town with the most doses, then the first by name
    main = F.min(F.when(F.col("patient_city").isNotNull(), F.struct(-F.col("_n"), "patient_city")))
    lad = by_town.groupBy("zip").agg(*[F.sum(c).alias(c) for c in LADDER], main["patient_city"].alias("town"))
    out = with_ladder(zips.join(lad, "zip", "left").na.fill(0, list(LADDER)))
    return out.select("zip", "town", F.col("full").cast("long"),
                      _pct3("full", "population").alias("full_pct"),
                      F.col("population").cast("long"), *[F.col(c).cast("long") for c in LADDER])


def coverage_time_series_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Daily cumulative full and at-least-one coverage per county and age group, gap-free."""
    census, doses = _load(spark, base, dated=True)
    groups = population(census, DIM_AGE_GROUP).withColumnRenamed("category", "age_group")
    # doses without an age belong to no group, so they don't stretch the county's calendar either
    d = doses.withColumn("age_group", vaccine_age_group("age_at_1stvaccination")).where(F.col("age_group").isNotNull())
    daily = _daily_ladder(d, ["county", "age_group"]).select(
        "county", "age_group", "date", F.col("full").alias("f"),
        (F.col("p1") + F.col("m1") + F.col("j1")).alias("a"))
    grid = date_range_per_group(daily, "date", COUNTY).join(groups, "county")
    keys = ["county", "age_group"]
    dense = densify(daily, grid, keys, fill={"f": 0, "a": 0})
    dense = (dense.withColumn("full_cum", cumulative("f", "date", keys))
             .withColumn("first_cum", cumulative("a", "date", keys)))
    return dense.select("county", "age_group", "date", F.col("full_cum").cast("long"),
                        F.col("first_cum").cast("long"),
                        safe_ratio("full_cum", "population", 100.0).alias("full_pct"),
                        safe_ratio("first_cum", "population", 100.0).alias("atleast1_pct"))


def coverage_time_series_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative coverage per county and census race category on its dose dates."""
    census, doses = _load(spark, base, dated=True)
    groups = population(census, DIM_RACE).withColumnRenamed("category", "race")
    d = doses.withColumnRenamed("race_ethnicity", "race").join(groups, ["county", "race"])
    keys = ["county", "race"]
    daily = d.groupBy(*keys, F.col("vdate").alias("date")).agg(
        *dose_counts(), F.first("population").alias("population"))
    daily = with_ladder(daily).withColumn(
        "_mrna_partial", (F.col("p1") - F.col("p2")) + (F.col("m1") - F.col("m2")))
    daily = (daily.withColumn("full_cum", cumulative("full", "date", keys))
             .withColumn("partial_cum", cumulative("_mrna_partial", "date", keys)))
    return daily.select("county", "race", "date", F.col("full_cum").cast("long"),
                        F.col("partial_cum").cast("long"),
                        _pct3("full_cum", "population").alias("full_pct"),
                        _pct3("partial_cum", "population").alias("partial_pct"))


def coverage_time_series_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative full-vaccination coverage per census postal code on a gap-free calendar."""
    f = Feeds(spark, base)
    census = census_table(f.census_population)
    zips = (census.where(F.col("dimension") == DIM_ZIP)
                             .select(F.col("category").alias("zip"), "population"))
    doses = (distinct_rows(f.immunizations, PUBLISHED_COLUMNS).withColumn("vdate", parse_mdy_padded("vaccination_date"))
             .where(F.col("vdate").isNotNull()).withColumn("zip", five_digit_zip("zip_code"))
             .join(zips.select("zip"), "zip"))
    daily = doses.groupBy("zip", F.col("vdate").alias("date")).agg(
        F.count_if(completes_series()).alias("f"))
    # one calendar for all postal codes: the global date bounds, attached to
    # every census zip through a constant key, then expanded per zip
    bounds = daily.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).withColumn("_k", F.lit(1))
    grid = (zips.withColumn("_k", F.lit(1)).join(F.broadcast(bounds), "_k")
            .select("zip", "population", F.explode(F.sequence("_lo", "_hi")).alias("date")))
    dense = densify(daily, grid, ["zip"], fill={"f": 0})
    dense = dense.withColumn("full_cum", cumulative("f", "date", ["zip"]))
    return dense.select("zip", "date", F.col("full_cum").cast("long"),
                        _pct3("full_cum", "population").alias("full_pct"))


# ------------------------------------------------------------ published tables

def vaccine_counts_table(spark: SparkSession, base: str) -> DataFrame:
    """Fully and partly vaccinated residents, those of 70 and over with coverage, and doses, per census county."""
    census, doses = _load(spark, base)
    senior = (F.col("age_at_1stvaccination") >= 70) & ((F.col("vaccination_code") == JSN) | (F.col("dosage_num") == 2))
    counts = doses.groupBy("county").agg(*dose_counts(), F.count_if(senior).alias("senior"))
    seniors = census.where((F.col("dimension") == DIM_AGE_GROUP) & F.col("category").isin("70-79", "80+"))
    table = with_ladder(census.select("county").distinct().join(counts, "county", "left")
                        .na.fill(0, [*LADDER, "senior"])).join(
        seniors.groupBy("county").agg(F.sum("population").alias("population")), "county", "left")
    none = F.lit(None).cast("double")
    labelled = {
        "Fully Vaccinated Residents": (F.col("full"), none),
        "Fully Vaccinated Residents 70+ (%)": (
            F.col("senior"), signif(safe_ratio("senior", "population", 100.0, zero=0.0))),
        "Partially Vaccinated Residents (awaiting second dose)": (F.col("partial"), none),
        "Total Doses Delivered": (sum((F.col(c) for c in LADDER[1:]), F.col(LADDER[0])), none),
    }
    long = table.select("county", F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), count.cast("long").alias("count"), pct.alias("percentage"))
        for label, (count, pct) in labelled.items()])).alias("l")).select("county", "l.*")
    share = F.when(F.col("percentage").isNull(), "").otherwise(
        F.concat(F.lit(" ("), shortest_decimal("percentage"), F.lit("%)")))
    return long.withColumn("display", F.concat(F.col("count").cast("string"), share))


def race_coverage_chart(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative full vaccination per county and dose date, one column per race group."""
    census, doses = _load(spark, base, dated=True)
    groups = {"hispanic": "Hispanic", "other": "Other", "white": "White"}
    d = doses.withColumn("_g", race_group3("race_ethnicity")).where(F.col("_g").isNotNull())
    daily = d.groupBy("county", F.col("vdate").alias("date")).agg(
        *[F.count_if(completes_series() & (F.col("_g") == g)).alias(name) for name, g in groups.items()])
    people = (census.where(F.col("dimension") == DIM_RACE).withColumn("_g", race_group3("category"))
              .groupBy("county").agg(*[F.sum(F.when(F.col("_g") == g, F.col("population"))).alias(f"_{name}")
                                       for name, g in groups.items()]))
    running = daily.select("county", "date", *[cumulative(name, "date", COUNTY).alias(name) for name in groups])
    return running.join(people, "county", "left").select(
        "county", "date", *[signif(safe_ratio(name, f"_{name}", 100.0, zero=0.0)).alias(name) for name in groups])


# ------------------------------------------------------------ milestones and workload

def dose_milestones(spark: SparkSession, base: str, every: int = 1000) -> DataFrame:
    """The dose with which each county passed every ``every``-th dose, and the days this took.

    Doses are numbered by date, person, dose number, then the rest of the row, with
    running totals over sorted ranges: no task holds all doses of a county.  Doses that
    are equal up to the product, the last column shown, may take their places in any
    order, so the columns after it are not sorted.  Nor is the date's text, which the
    parsed date determines.
    """
    census, read = census_table(Feeds(spark, base).census_population), IMMUNIZATIONS.names
    read = read[:read.index("vaccination_code") + 1]
    order = ["vdate", "patient_id", "dosage_num", *(c for c in read if c not in ("patient_id", "dosage_num", "vaccination_date"))]
    immunizations = Feeds(spark, base).immunizations
    doses = kept_doses(immunizations, census, dated=True, columns=[*read, "patient_county"]).select(*COUNTY, *order)
    # few of the doses, written once: each milestone is read for itself and for the one after it
    passed = staged(running_totals(doses, COUNTY, order, {"milestone": 1}).where(F.col("milestone") % every == 0).select(
        "county", "milestone", F.col("vdate").alias("date"), "patient_id", "dosage_num", "vaccination_code"), "milestones")
    # repeats don't change the first day
    every_row = match_county(immunizations, "patient_county", county_lookup(census), strip_county_suffix=True)
    first = (every_row.groupBy("county").agg(F.min(parse_mdy_padded("vaccination_date")).alias("since"))
             .withColumn("milestone", F.lit(every).cast("long")))
    before = passed.select("county", F.col("date").alias("since"), F.col("milestone") + every)
    return (passed.join(before.toDF("county", "since", "milestone").unionByName(first), ["county", "milestone"])
            .withColumn("days_taken", F.datediff("date", "since")).drop("since"))


def clinic_workload_7day(spark: SparkSession, base: str) -> DataFrame:
    """Doses and open days of each clinic in the trailing seven calendar days, on its days with doses."""
    daily = (distinct_rows(Feeds(spark, base).immunizations, ["clinic_id", "vaccination_date"])
             .withColumn("date", parse_mdy_padded("vaccination_date")).where(F.col("date").isNotNull())
             .groupBy("clinic_id", "date").agg(F.count("*").alias("doses")))
    keys = ["clinic_id"]
    week = daily.withColumn("_day", day_number("date")).withColumn("_open", F.lit(1)).select(
        "*", rolling("doses", "_day", keys, frame="range").alias("doses_7d"),
        rolling("_open", "_day", keys, frame="range").alias("open_days_7d"))
    peak = over_group(F.max(F.struct("doses_7d", -F.col("_day"))), keys)
    return week.select("clinic_id", "date", "doses", "doses_7d", "open_days_7d",
                       (F.struct("doses_7d", -F.col("_day")) == peak).alias("busiest"))
