"""Case indicators: daily counts, incidence, group rates, demographics, trends.

Every query starts from the same kept-case set: case reports whose county
matches a census county (census spelling), reduced to one row per person
(``profileid``) by earliest report date, then earliest export time, then the
rest of the row.  Person-level work is a map-side-combined aggregate; every
window afterwards runs on per-county daily series, whose size is bounded by
the calendar rather than by the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import day_number, month_start, parse_mdy_padded, parse_us_date, week_start
from ..functions.keys import text_key
from ..functions.numeric import safe_ratio
from ..functions.rules import (AGE_DECADES, CONFIRMED, DIED, DIM_AGE_DECADE, DIM_RACE,
                               DIM_SEX, DIM_TOTAL, INCIDENCE_RULES, PROBABLE, age_decade, classify, race_group4,
                               trend)
from ..operators.aggregate import crosstab, discrete_quantiles, share_of_total
from ..operators.dedup import distinct_rows, keep_first
from ..operators.lookup import (census_table, county_lookup, match_county,
                                population)
from ..operators.rolling import latest_n, position, rolling, run_number
from ..operators.spine import date_range_per_group, densify
from ..operators.stats import coefficient_rows, describe, ols_fit, turning_point
from ..sources.feeds import Feeds

COUNTY = ["county"]


def is_confirmed():
    return text_key("casestatus") == CONFIRMED


def is_probable():
    return text_key("casestatus") == PROBABLE


def is_case():
    """Confirmed or probable status, compared trimmed and ignoring case."""
    return text_key("casestatus").isin(CONFIRMED, PROBABLE)


def is_death():
    return F.col("outcome") == DIED


# ---------------------------------------------------------------- kept cases

def kept_cases(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Case reports in census counties, one row per profileid.

    The chosen report has the earliest ``reporteddate`` (nulls last), then the
    earliest ``exported_at``, then the smallest remaining raw columns.
    ``county`` carries the census spelling, ``county_raw`` the reported text.
    """
    matched = match_county(cases, "county", county_lookup(census_table(census)))
    return keep_first(matched, ["profileid"], ["reporteddate", "exported_at"])


def _pop_total(census: DataFrame) -> DataFrame:
    return population(census_table(census), DIM_TOTAL, "All")


def _loaded(spark: SparkSession, base: str):
    f = Feeds(spark, base)
    return f, kept_cases(f.case_reports, f.census_population)


# ----------------------------------------------------------- daily case table

def case_day_events(kept: DataFrame) -> DataFrame:
    """(county, date, confirmed, probable, deaths, reported) per report and death date."""
    events = kept.select("county", F.explode(F.array(
        F.struct(F.col("reporteddate").alias("date"), is_confirmed().cast("long").alias("c"),
                 is_probable().cast("long").alias("p"), F.lit(0).cast("long").alias("d")),
        F.struct(F.col("deathdate").alias("date"), F.lit(0).cast("long").alias("c"),
                 F.lit(0).cast("long").alias("p"),
                 F.coalesce(is_death(), F.lit(False)).cast("long").alias("d")),
    )).alias("e")).select("county", "e.*")
    return events.where(F.col("date").isNotNull())


def daily_case_table(kept: DataFrame, outbreaks: DataFrame | None = None,
                     census: DataFrame | None = None) -> DataFrame:
    """Gap-free daily confirmed, probable, death and new-outbreak counts per county.

    The calendar of a county spans every date seen in its kept cases' report
    and death dates and its outbreaks' first-case dates.
    """
    events = case_day_events(kept).withColumn("o", F.lit(0).cast("long"))
    if outbreaks is not None:
        ob = match_county(outbreaks, "county", county_lookup(census_table(census)))
        ob = (ob.select("county", parse_us_date("first_case_date").alias("date"))
              .where(F.col("date").isNotNull())
              .select("county", "date", *[F.lit(0).cast("long").alias(c) for c in "cpd"],
                      F.lit(1).cast("long").alias("o")))
        events = events.unionByName(ob)
    daily = events.groupBy("county", "date").agg(
        F.sum("c").alias("confirmed_cases"), F.sum("p").alias("probable_cases"),
        F.sum("d").alias("deaths"), F.sum("o").alias("new_outbreaks"))
    spine = date_range_per_group(daily, "date", COUNTY)
    zero = {c: 0 for c in ("confirmed_cases", "probable_cases", "deaths", "new_outbreaks")}
    return densify(daily, spine, COUNTY, fill=zero)


def case_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily confirmed/probable/deaths/new outbreaks per county on a gap-free calendar."""
    f, kept = _loaded(spark, base)
    out = daily_case_table(kept, f.outbreaks, f.census_population)
    return out.select("county", "date", "confirmed_cases", "probable_cases", "deaths",
                      "new_outbreaks")


def case_daily_counts_last_30_days(spark: SparkSession, base: str) -> DataFrame:
    """The 30 newest dates of each county's daily case table (report-date calendar)."""
    _, kept = _loaded(spark, base)
    events = case_day_events(kept)
    daily = events.groupBy("county", "date").agg(
        F.sum("c").alias("confirmed_cases"), F.sum("p").alias("probable_cases"),
        F.sum("d").alias("deaths"))
    spine = date_range_per_group(kept, "reporteddate", COUNTY)
    dense = densify(daily, spine, COUNTY,
                    fill={"confirmed_cases": 0, "probable_cases": 0, "deaths": 0})
    return latest_n(dense, "date", 30, COUNTY).select(
        "county", "date", "confirmed_cases", "probable_cases", "deaths")


# -------------------------------------------------------------------- totals

def case_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Confirmed, probable, deaths and PCR tests per census county (zeros when absent)."""
    f, kept = _loaded(spark, base)
    census = census_table(f.census_population)
    counties = census.select("county").distinct()
    case_tot = kept.groupBy("county").agg(
        F.count_if(is_confirmed()).alias("confirmed_cases"),
        F.count_if(is_probable()).alias("probable_cases"),
        F.count_if(is_death()).alias("deaths"))
    pcr = match_county(f.lab_rollup.where(F.col("test_type") == "PCR"), "county",
                       county_lookup(census))
    pcr_tot = (pcr.select("county", "lab_id", "dateadded", "total_tests").distinct()
               .groupBy("county").agg(F.sum("total_tests").alias("pcr_tests")))
    out = (counties.join(case_tot, "county", "left").join(pcr_tot, "county", "left")
           .na.fill(0, ["confirmed_cases", "probable_cases", "deaths", "pcr_tests"]))
    return out.select("county", *[F.col(c).cast("long") for c in
                                  ("confirmed_cases", "probable_cases", "deaths", "pcr_tests")])


# -------------------------------------------------------------- demographics

def demographic_counts(kept: DataFrame) -> DataFrame:
    """Cases per (county, dimension, category) for age decade, sex and race group.

    Reports of unknown sex are excluded; missing values count as 'Unknown'.
    """
    k = kept.where(F.col("gender").isNull() | (F.col("gender") != "Unknown"))
    long = k.select("county", F.explode(F.array(
        F.struct(F.lit("age").alias("dimension"),
                 F.coalesce(age_decade("age_at_reported"), F.lit("Unknown")).alias("category")),
        F.struct(F.lit("sex").alias("dimension"),
                 F.coalesce(F.col("gender"), F.lit("Unknown")).alias("category")),
        F.struct(F.lit("race").alias("dimension"),
                 race_group4("single_race_ethnicity_with_ciis").alias("category")),
    )).alias("g")).select("county", "g.*")
    return long.groupBy("county", "dimension", "category").agg(F.count(F.lit(1)).alias("cases"))


def case_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Case counts by ten-year age group, sex and four-way race group per county."""
    _, kept = _loaded(spark, base)
    return demographic_counts(kept).select("county", "dimension", "category", "cases")


def bilingual_demographic_labels(spark: SparkSession, base: str) -> DataFrame:
    """Sex and race case counts with their second-language label (unmapped pass through)."""
    from ..operators.lookup import translate
    f, kept = _loaded(spark, base)
    counts = demographic_counts(kept).where(F.col("dimension").isin("sex", "race"))
    out = translate(counts, "category", f.label_translations, "label_es")
    return out.select("county", "dimension", "category", "label_es", "cases")


def case_census_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Share of cases against share of census population per county and category."""
    f, kept = _loaded(spark, base)
    census = census_table(f.census_population)
    dims = {"age": DIM_AGE_DECADE, "sex": DIM_SEX, "race": DIM_RACE}
    cats = census.where(F.col("dimension").isin(*dims.values())).select(
        "county",
        F.when(F.col("dimension") == DIM_AGE_DECADE, "age")
        .when(F.col("dimension") == DIM_SEX, "sex").otherwise("race").alias("dimension"),
        "category", "population")
    tagged = kept.select("county", F.explode(F.array(
        F.struct(F.lit("age").alias("dimension"), age_decade("age_at_reported").alias("category")),
        F.struct(F.lit("sex").alias("dimension"), F.col("gender").alias("category")),
        F.struct(F.lit("race").alias("dimension"),
                 F.col("single_race_ethnicity_with_ciis").alias("category")),
    )).alias("g")).select("county", "g.*").where(F.col("category").isNotNull())
    counts = tagged.groupBy("county", "dimension", "category").agg(F.count(F.lit(1)).alias("cases"))
    scope = ["county", "dimension"]
    out = (cats.join(counts, ["county", "dimension", "category"], "left")
           .na.fill(0, ["cases"])
           .withColumn("case_pct", share_of_total("cases", scope))
           .withColumn("census_pct", share_of_total("population", scope)))
    return out.select("county", "dimension", "category", F.col("cases").cast("long"),
                      "case_pct", "census_pct")


def monthly_case_age_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Month x age-group case counts per county, missing cells 0, with a total."""
    _, kept = _loaded(spark, base)
    labels = AGE_DECADES + ["unknown"]
    names = [f"age_{g.replace('-', '_').replace('+', '_plus')}" for g in AGE_DECADES] + ["age_unknown"]
    rows = (kept.where(F.col("reporteddate").isNotNull())
            .select("county", month_start("reporteddate").alias("month"),
                    F.coalesce(age_decade("age_at_reported"), F.lit("unknown")).alias("g")))
    wide = crosstab(rows, ["county", "month"], "g", labels, names)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return wide.select("county", "month", *[F.col(n).cast("long") for n in names],
                       total.cast("long").alias("total"))


def monthly_case_sex_race_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Month by sex and month by race-group case counts per county, with the month's total."""
    _, kept = _loaded(spark, base)
    race = race_group4("single_race_ethnicity_with_ciis")
    cells = {"male": F.col("gender") == "Male", "female": F.col("gender") == "Female",
             "white": race == "White", "hispanic_latinx": race == "Hispanic/Latinx",
             "race_other": race == "Other", "race_unknown": race == "Unknown"}
    return (kept.where(F.col("reporteddate").isNotNull())
            .groupBy("county", month_start("reporteddate").alias("month"))
            .agg(*[F.count_if(cell).alias(name) for name, cell in cells.items()], F.count(F.lit(1)).alias("total")))


# ---------------------------------------------------------------- incidence

def daily_cases(kept: DataFrame, status: F.Column | None = None) -> DataFrame:
    """(county, date, cases) on each county's calendar of report dates of ``status`` cases."""
    status = is_case() if status is None else status
    sel = kept.where(status & F.col("reporteddate").isNotNull())
    daily = sel.groupBy("county", F.col("reporteddate").alias("date")).agg(
        F.count(F.lit(1)).alias("cases"))
    spine = date_range_per_group(daily, "date", COUNTY)
    return densify(daily, spine, COUNTY, fill={"cases": 0})


def incidence_series(kept: DataFrame, census: DataFrame) -> DataFrame:
    """(county, date, cases_7d, rate): trailing 7-day cases per 100,000, newest day dropped."""
    d = daily_cases(kept)
    d = (d.withColumn("cases_7d", rolling("cases", "date", COUNTY, 7, "sum"))
         .withColumn("_last", F.max("date").over(_county_window()))
         .where(F.col("date") < F.col("_last")))
    d = d.join(_pop_total(census), "county")
    return d.select("county", "date", F.col("cases_7d").cast("long"),
                    safe_ratio("cases_7d", "population", 100000.0).alias("rate"))


def _county_window():
    from pyspark.sql import Window
    return Window.partitionBy("county")


def incidence_7day_per_100k(spark: SparkSession, base: str) -> DataFrame:
    """Trailing seven-day case incidence per 100,000 residents per county and day."""
    f, kept = _loaded(spark, base)
    return incidence_series(kept, f.census_population)


def monthly_mean_incidence(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean of the daily seven-day incidence rate per county."""
    f, kept = _loaded(spark, base)
    inc = incidence_series(kept, f.census_population)
    return (inc.groupBy("county", month_start("date").alias("month"))
            .agg(F.avg("rate").alias("mean_rate"), F.count(F.lit(1)).alias("days")))


def top_counties_by_incidence(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` counties with the highest latest seven-day incidence."""
    f, kept = _loaded(spark, base)
    inc = incidence_series(kept, f.census_population)
    last = latest_n(inc, "date", 1, COUNTY)
    # Top-k: each partition keeps its best n before they are merged; only
    # those n rows are then numbered.
    order = [F.col("rate").desc(), F.col("county").asc()]
    top = last.orderBy(*order).limit(n)
    from pyspark.sql import Window
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "county", "date", "rate")


def county_incidence_trend_fit(spark: SparkSession, base: str, days: int = 28) -> DataFrame:
    """Least-squares slope of daily incidence over each county's newest ``days`` rows."""
    f, kept = _loaded(spark, base)
    inc = latest_n(incidence_series(kept, f.census_population), "date", days, COUNTY)
    inc = inc.withColumn("x", (day_number("date") - F.min(day_number("date")).over(
        _county_window())).cast("double"))
    fit = ols_fit(inc, "rate", "x", COUNTY).where(F.col("n") == days)
    return fit.select("county", "slope", "intercept", "r2")


# ------------------------------------------------------------- group rates

def _group_forward_rate(kept: DataFrame, census: DataFrame, group_col: F.Column,
                        dimension: str, out: str) -> DataFrame:
    dated = kept.where(F.col("reporteddate").isNotNull())
    spine = date_range_per_group(dated, "reporteddate", COUNTY)
    pops = (population(census_table(census), dimension)
                             .withColumnRenamed("category", out))
    counts = (dated.withColumn(out, group_col).where(F.col(out).isNotNull())
              .groupBy("county", out, F.col("reporteddate").alias("date"))
              .agg(F.count(F.lit(1)).alias("cases")))
    # one row per (county, census category, date in the county's range)
    grid = spine.join(pops, "county")
    dense = densify(counts, grid, ["county", out], fill={"cases": 0})
    keys = ["county", out]
    return dense.select(
        "county", out, "date",
        rolling("cases", "date", keys, 7, "sum", side="forward").cast("long").alias("cases_7d"),
        "population").withColumn(
        "rate", safe_ratio("cases_7d", "population", 100000.0)).drop("population")


def age_rate_table(kept: DataFrame, census: DataFrame) -> DataFrame:
    return _group_forward_rate(kept, census, age_decade("age_at_reported"), DIM_AGE_DECADE,
                               "age_group")


def age_specific_7day_rate(spark: SparkSession, base: str) -> DataFrame:
    """Forward seven-day case rate per 100,000 per county, ten-year age group and day."""
    f, kept = _loaded(spark, base)
    return age_rate_table(kept, f.census_population)


def race_specific_7day_rate(spark: SparkSession, base: str) -> DataFrame:
    """Forward seven-day case rate per 100,000 per county, census race category and day."""
    f, kept = _loaded(spark, base)
    return _group_forward_rate(kept, f.census_population, F.col("single_race_ethnicity_with_ciis"),
                               DIM_RACE, "race_group")


def age_rate_30day_window(spark: SparkSession, base: str) -> DataFrame:
    """Age-specific forward rates on the 37 dates before each county's newest seven."""
    f, kept = _loaded(spark, base)
    rates = age_rate_table(kept, f.census_population)
    return latest_n(rates, "date", 37, ["county", "age_group"], skip=7)


# ------------------------------------------------------- joined and weekly

def pcr_rollup_rows(lab_rollup: DataFrame, census: DataFrame) -> DataFrame:
    """PCR rows of the lab rollup in census counties (census spelling)."""
    return match_county(lab_rollup.where(F.col("test_type") == "PCR"), "county",
                        county_lookup(census_table(census)))


def cases_tests_daily_joined(spark: SparkSession, base: str) -> DataFrame:
    """Cases and PCR tests per county over the union of dates of both sources."""
    f, kept = _loaded(spark, base)
    cases = (kept.where(is_case() & F.col("reporteddate").isNotNull())
             .groupBy("county", F.col("reporteddate").alias("date"))
             .agg(F.count(F.lit(1)).alias("cases")))
    tests = (pcr_rollup_rows(f.lab_rollup, f.census_population)
             .groupBy("county", F.col("dateadded").alias("date"))
             .agg(F.sum("n_tests").alias("pcr_tests")))
    out = cases.join(tests, ["county", "date"], "full").na.fill(0, ["cases", "pcr_tests"])
    return out.select("county", "date", F.col("cases").cast("long"),
                      F.col("pcr_tests").cast("long"),
                      safe_ratio("cases", "pcr_tests", 100.0).alias("cases_per_100_tests"))


def weekly_county_report(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cases, deaths, PCR tests, positivity and vaccine doses per county."""
    f, kept = _loaded(spark, base)
    census = census_table(f.census_population)
    zero = F.lit(0).cast("long")
    measures = ["cases", "deaths", "pcr_tests", "pcr_positive", "doses"]

    def part(df, week_col, **vals):
        return df.select("county", week_start(week_col).alias("week"),
                         *[(vals[m] if m in vals else zero).cast("long").alias(m) for m in measures])

    cases = part(kept.where(is_case() & F.col("reporteddate").isNotNull()), "reporteddate",
                 cases=F.lit(1))
    deaths = part(kept.where(is_death() & F.col("deathdate").isNotNull()), "deathdate",
                  deaths=F.lit(1))
    pcr = part(pcr_rollup_rows(f.lab_rollup, census), "dateadded",
               pcr_tests=F.col("n_tests"), pcr_positive=F.coalesce(F.col("n_positive"), F.lit(0)))
    doses = match_county(distinct_rows(f.immunizations, ["patient_county", "vaccination_date"]), "patient_county",
                         county_lookup(census), strip_county_suffix=True)
    doses = doses.withColumn("vdate", parse_mdy_padded("vaccination_date")).where(
        F.col("vdate").isNotNull())
    dose_part = part(doses, "vdate", doses=F.lit(1))
    allp = cases.unionByName(deaths).unionByName(pcr).unionByName(dose_part)
    weekly = allp.groupBy("county", "week").agg(*[F.sum(m).alias(m) for m in measures])
    weekly = weekly.where(sum((F.col(m) != 0).cast("int") for m in measures) > 0)
    weekly = weekly.join(_pop_total(census), "county", "left")
    return weekly.select(
        "county", "week", "cases", "deaths", "pcr_tests", "pcr_positive",
        safe_ratio("pcr_positive", "pcr_tests", 100.0).alias("positivity"), "doses",
        safe_ratio("cases", "population", 100000.0).alias("incidence"))


def case_rate_vs_coverage_by_age(spark: SparkSession, base: str,
                                 vaccine_start: str = "2020-12-14") -> DataFrame:
    """Cases per 100,000 since vaccines started next to first-dose coverage, per age decade."""
    f, kept = _loaded(spark, base)
    census = census_table(f.census_population)
    groups = (population(census, DIM_AGE_DECADE).withColumnRenamed(
        "category", "age_group"))
    cases = (kept.where(F.col("reporteddate") >= F.lit(vaccine_start).cast("date"))
             .groupBy("county", age_decade("age_at_reported").alias("age_group"))
             .agg(F.count(F.lit(1)).alias("cases")))
    read = ["patient_county", "dosage_num", "age_at_1stvaccination"]
    doses = match_county(distinct_rows(f.immunizations, read).where(F.col("dosage_num") == 1),
                         "patient_county", county_lookup(census), strip_county_suffix=True)
    firsts = (doses.groupBy("county", age_decade("age_at_1stvaccination").alias("age_group"))
              .agg(F.count(F.lit(1)).alias("first_doses")))
    out = (groups.join(cases, ["county", "age_group"], "left")
           .join(firsts, ["county", "age_group"], "left").na.fill(0, ["cases", "first_doses"]))
    return out.select("county", "age_group", F.col("cases").cast("long"),
                      safe_ratio("cases", "population", 100000.0).alias("case_rate"),
                      F.col("first_doses").cast("long"),
                      safe_ratio("first_doses", "population", 100.0).alias("atleast1_pct"))


# ------------------------------------------------------- period comparison

def period_comparison_7v28(spark: SparkSession, base: str) -> DataFrame:
    """Daily averages over the newest 7 and 28 days per county and measure, with a trend."""
    f, kept = _loaded(spark, base)
    daily = daily_case_table(kept)
    keys = COUNTY
    daily = daily.withColumn(
        "incidence_cases", rolling(F.col("confirmed_cases") + F.col("probable_cases"), "date",
                                   keys, 7, "sum"))
    daily = daily.join(_pop_total(f.census_population), "county").withColumn(
        "incidence", safe_ratio("incidence_cases", "population", 100000.0))
    daily = daily.withColumn("_rn", position("date", keys, descending=True))
    measures = ["confirmed_cases", "probable_cases", "deaths", "incidence"]
    long = daily.select("county", "_rn", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures
    ])).alias("m")).select("county", "_rn", "m.*")
    agg = (long.where(F.col("_rn") <= 28).groupBy("county", "measure").agg(
        F.avg(F.when(F.col("_rn") <= 7, F.col("v"))).alias("avg_7"),
        F.avg("v").alias("avg_28"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 28))
    return agg.select("county", "measure", "avg_7", "avg_28", trend("avg_7", "avg_28").alias("trend"))


def two_period_series(kept: DataFrame) -> DataFrame:
    """Daily confirmed counts labelled 'current' (newest 7 dates) or 'previous' (8-14)."""
    d = daily_cases(kept, is_confirmed()).withColumn("_rn", position("date", COUNTY, descending=True))
    return (d.where(F.col("_rn") <= 14)
            .withColumn("period", F.when(F.col("_rn") <= 7, "current").otherwise("previous")))


def period_descriptive_stats(spark: SparkSession, base: str) -> DataFrame:
    """n, mean, median, sd, se, min, max of daily confirmed cases per county and period."""
    _, kept = _loaded(spark, base)
    s = describe(two_period_series(kept), "cases", ["county", "period"]).where(F.col("n") >= 2)
    return s.select("county", "period", F.col("n").cast("long"), "mean", "median", "sd", "se",
                    F.col("min").cast("long"), F.col("max").cast("long"))


def two_period_regression(spark: SparkSession, base: str) -> DataFrame:
    """OLS of daily confirmed cases on a current-period indicator, per county."""
    _, kept = _loaded(spark, base)
    s = two_period_series(kept).withColumn(
        "x", (F.col("period") == "current").cast("double")).withColumn(
        "y", F.col("cases").cast("double"))
    periods = s.groupBy("county").agg(F.countDistinct("period").alias("_np"))
    fit = ols_fit(s, "y", "x", COUNTY).join(periods, "county").where(
        (F.col("_np") == 2) & (F.col("n") >= 3))
    return coefficient_rows(fit, COUNTY).select(
        "county", "term", "estimate", "std_error", "t", "p_value", "ci_low", "ci_high")


# ----------------------------------------------------------- reporting delay

# Reports exported more than this many days after their report date count as late.
LATE_AFTER_DAYS = 14


def case_reporting_delay(spark: SparkSession, base: str,
                         late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Days from report date to export per county and report week: median, 90th percentile, late share.

    Every distinct report row counts (exact repeats once), so re-exports show
    up as the delays they are; rows without a report date or export time are
    left out.  The export day is taken in the session time zone.  Quantiles
    are exact (``operators.aggregate.discrete_quantiles``): the value at
    position floor((n - 1) q) of the week's sorted delays.
    """
    f = Feeds(spark, base)
    rows = match_county(distinct_rows(f.case_reports), "county",
                        county_lookup(census_table(f.census_population)))
    d = (rows.where(F.col("reporteddate").isNotNull() & F.col("exported_at").isNotNull())
         .select("county", week_start("reporteddate").alias("week"),
                 F.datediff(F.to_date("exported_at"), F.col("reporteddate")).alias("delay")))
    q = discrete_quantiles(d, ["county", "week"], "delay",
                           {"median_delay": (1, 2), "p90_delay": (9, 10)},
                           above={"late_reports": late_after})
    return q.select("county", "week", F.col("n").cast("long").alias("reports"),
                    F.col("median_delay").cast("int"), F.col("p90_delay").cast("int"),
                    F.col("max").cast("int").alias("max_delay"), F.col("late_reports").cast("long"),
                    (F.col("late_reports") * F.lit(100.0) / F.col("n")).alias("late_pct"))


# ------------------------------------------------------------ episodes and turns

def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each unbroken period of a county at one incidence level, with its length and peak."""
    f, kept = _loaded(spark, base)
    days = incidence_series(kept, f.census_population).withColumn("level", classify("rate", INCIDENCE_RULES))
    runs = days.withColumn("_run", run_number("level", "date", COUNTY))
    peak = F.max(F.struct("rate", -F.unix_date("date"), "date"))
    return (runs.groupBy("county", "_run", "level").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"), peak.alias("_peak"))
        .select("county", "first_day", "last_day", "days", "level", F.col("_peak.rate").alias("peak_rate"),
                F.col("_peak.date").alias("peak_day")))


def county_trend_turning_day(spark: SparkSession, base: str) -> DataFrame:
    """The day from which a second line fits a county's daily cases best, with both slopes."""
    _, kept = _loaded(spark, base)
    series = daily_cases(kept).withColumn("_last", F.max("date").over(_county_window())).where(F.col("date") < F.col("_last"))
    return turning_point(series, "cases", "date", COUNTY).toDF("county", "turning_day", "slope_before", "slope_after")


# A report this many days after an infection's first report is a new infection.
REINFECTION_AFTER_DAYS = 90


def infection_episodes(spark: SparkSession, base: str, after: int = REINFECTION_AFTER_DAYS) -> DataFrame:
    """One row per person and infection, repeated reports of the same infection folded in.

    The days count from an infection's first report, so each one decides where the
    next begins: a person's distinct report days, whose number the calendar bounds,
    are folded in order.
    """
    reports = Feeds(spark, base).case_reports.where(is_case() & F.col("reporteddate").isNotNull())
    days = reports.groupBy("profileid").agg(F.array_sort(F.collect_set("reporteddate")).alias("days"))

    def add(found, day):
        current = F.get(found, F.size(found) - 1)
        begins = F.size(found).eqNullSafe(F.lit(0)) | (F.datediff(day, current["first_day"]) >= after)
        new = F.struct(day.alias("first_day"), day.alias("last_day"), F.lit(1).cast("long").alias("report_days"))
        more = F.struct(current["first_day"].alias("first_day"), day.alias("last_day"),
                        (current["report_days"] + 1).alias("report_days"))
        earlier = F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0)))
        return F.when(begins, F.concat(found, F.array(new))).otherwise(F.concat(earlier, F.array(more)))

    none = F.array().cast("array<struct<first_day:date,last_day:date,report_days:bigint>>")
    episodes = days.select("profileid", F.aggregate("days", none, add).alias("e"))
    return episodes.select("profileid", "e", F.posexplode("e").alias("at", "one")).select(
        "profileid", (F.col("at") + 1).alias("episode"), "one.*",
        F.datediff("one.first_day", F.get("e", F.col("at") - 1)["first_day"]).alias("days_since_previous"))


# ------------------------------------------------------------ nowcast

def case_nowcast(spark: SparkSession, base: str, report_day: dt.date = dt.date(2021, 6, 15)) -> DataFrame:
    """Cases that each day will have once late reports are in, as estimated on ``report_day``.

    For every delay, the cases old enough to have shown it tell which share of those
    known by then came just then.  A day's known cases are divided by the chance
    that a case of its age is known already.
    """
    _, kept = _loaded(spark, base)
    exported = F.date_from_unix_date(F.expr("CAST(unix_micros(exported_at) DIV 86400000000 AS INT)"))
    today = F.lit(report_day)
    cases = kept.where(is_case() & (F.col("reporteddate") <= today)).select(
        "county", F.col("reporteddate").alias("date"), F.datediff(today, "reporteddate").alias("age"),
        F.greatest(F.datediff(exported, "reporteddate"), F.lit(0)).alias("delay"),
        F.coalesce(exported <= today, F.lit(False)).cast("long").alias("known"))
    # a known case counts for the delays from its own up to its age
    cells = cases.groupBy("age", "delay").agg(F.sum("known").alias("n"))
    zero = F.lit(0).cast("long")
    steps = cells.select(F.explode(F.array(
        F.struct(F.col("delay").alias("d"), F.col("n").alias("hits"), F.col("n").alias("change")),
        F.struct((F.col("age") + 1).alias("d"), zero.alias("hits"), (-F.col("n")).alias("change")),
        F.struct(F.col("age").alias("d"), zero.alias("hits"), zero.alias("change")))).alias("s")).select("s.*")
    by_day = steps.groupBy("d").agg(F.sum("hits").alias("hits"), F.sum("change").alias("change"))
    # one row per number of days, so these windows are as small as the calendar
    counted = by_day.withColumn("of", F.sum("change").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)))
    late = 1 - F.when(F.col("of") > 0, F.col("hits") / F.col("of")).otherwise(0.0)
    longer = Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    complete = counted.withColumn("late", late).select(
        F.col("d").alias("age"), F.coalesce(F.product("late").over(longer), F.lit(1.0)).alias("complete"))
    days = cases.groupBy("county", "date", "age").agg(F.sum("known").alias("known"), F.count(F.lit(1)).alias("final"))
    return days.join(complete, "age").select(
        "county", "date", "known", "final", "complete", safe_ratio("known", "complete").alias("expected"))
