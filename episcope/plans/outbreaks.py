"""Outbreak indicators and the combined milestone table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start, parse_us_date
from ..functions.numeric import fixed_decimals
from ..functions.rules import INCIDENCE_RULES, POSITIVITY_RULES, TESTING_RULES, classify
from ..operators.lookup import census_table, county_lookup, match_county
from ..operators.rolling import latest_n, over_group
from ..sources.feeds import Feeds
from . import cases as case_plans
from . import labs as lab_plans


def cleaned_outbreaks(outbreaks: DataFrame, census: DataFrame) -> DataFrame:
    """Every outbreak row with canonical county (null when unmatched) and parsed date."""
    m = match_county(outbreaks, "county", county_lookup(census_table(census)), keep_unmatched=True)
    return m.select("outbreak_id", "county", "setting_type",
                    parse_us_date("first_case_date").alias("first_case_date"),
                    "n_cases", F.coalesce("n_deaths", F.lit(0)).cast("int").alias("n_deaths"),
                    "status")


def outbreak_list_export(spark: SparkSession, base: str) -> DataFrame:
    """Outbreak list for publication: canonical county, parsed first-case date."""
    f = Feeds(spark, base)
    return cleaned_outbreaks(f.outbreaks, f.census_population)


def outbreaks_by_month(spark: SparkSession, base: str) -> DataFrame:
    """New outbreaks and confirmed plus probable cases per county and month."""
    f = Feeds(spark, base)
    ob = (cleaned_outbreaks(f.outbreaks, f.census_population)
          .where(F.col("county").isNotNull() & F.col("first_case_date").isNotNull())
          .select("county", month_start("first_case_date").alias("month"),
                  F.lit(1).cast("long").alias("o"), F.lit(0).cast("long").alias("c")))
    kept = case_plans.kept_cases(f.case_reports, f.census_population)
    cs = (kept.where(case_plans.is_case() & F.col("reporteddate").isNotNull())
          .select("county", month_start("reporteddate").alias("month"),
                  F.lit(0).cast("long").alias("o"), F.lit(1).cast("long").alias("c")))
    out = ob.unionByName(cs).groupBy("county", "month").agg(
        F.sum("o").alias("outbreaks"), F.sum("c").alias("cases"))
    return out.select("county", "month", F.col("outbreaks").cast("long"),
                      F.col("cases").cast("long"))


# Milestone names of the published table.
INCIDENCE_MILESTONE = "7-day Cumulative Incidence Rate"
POSITIVITY_MILESTONE = "7-day Average Positivity (%)"
TESTING_MILESTONE = "Testing Rate"


def milestone_alert_table(spark: SparkSession, base: str) -> DataFrame:
    """Latest incidence, PCR positivity and testing rate per county, each with its level."""
    f = Feeds(spark, base)
    kept = case_plans.kept_cases(f.case_reports, f.census_population)
    inc = latest_n(case_plans.incidence_series(kept, f.census_population), "date", 1, ["county"])
    pos = latest_n(lab_plans.pcr_positivity_7day(spark, base), "date", 1, ["county"])
    tst = latest_n(lab_plans.testing_rate_per_1k(spark, base), "date", 1, ["county"])

    def row(df, name, rules):
        return df.select("county", F.lit(name).alias("milestone"), "date",
                         F.col("rate").alias("value"),
                         fixed_decimals("rate", 1).alias("metric"),
                         classify("rate", rules).alias("status"))

    rows = (row(inc, INCIDENCE_MILESTONE, INCIDENCE_RULES)
            .unionByName(row(pos, POSITIVITY_MILESTONE, POSITIVITY_RULES))
            .unionByName(row(tst, TESTING_MILESTONE, TESTING_RULES)))
    from pyspark.sql import Window
    complete = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("county")))
    return complete.where(F.col("_n") == 3).drop("_n")


# Target lines of each charted series.
TARGETS = {"incidence": (100.0, 250.0, 500.0), "positivity": (5.0, 7.5, 10.0), "testing": (0.75, None, None)}
# Fixed upper axis bound of the incidence chart; the others end this far above the county's highest value.
INCIDENCE_AXIS, HEADROOM = 800.0, 2.0


def milestone_chart_series(spark: SparkSession, base: str) -> DataFrame:
    """Incidence, positivity and testing rate per county and date, with target lines and axis bounds."""
    testing = lab_plans.testing_rates(spark, base).withColumn(
        "axis_max", over_group(F.max("day_rate"), ["county"]) + HEADROOM)
    series = {"incidence": case_plans.incidence_7day_per_100k(spark, base).withColumn("axis_max", F.lit(INCIDENCE_AXIS)),
              "positivity": lab_plans.pcr_positivity_7day(spark, base), "testing": testing}
    parts = [rows.select(F.lit(name).alias("series"), "county", "date", F.col("rate").alias("value"),
                         F.lit(0.0).alias("axis_min"),
                         *[F.lit(t).cast("double").alias(f"target_{i}") for i, t in enumerate(TARGETS[name], 1)],
                         "axis_max") for name, rows in series.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
