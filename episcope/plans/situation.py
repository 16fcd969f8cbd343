"""The situation table over all counties: this week, last week and the last four."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_us_date
from ..functions.rules import trend
from ..operators.lookup import census_table, county_lookup, match_county
from ..sources.feeds import Feeds
from . import cases as case_plans
from .hospital import facility_days

MEASURES = ("confirmed_cases", "probable_cases", "total_cases", "deaths", "outbreaks", "pcr_tests", "hospital_patients")


def situation_summary_all_counties(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the current and previous seven days and daily means over 7 and 28 days, per measure.

    The periods end at the newest PCR date of the lab rollup; a day without
    rows counts as 0, and a measure without any rows still has its row.
    """
    f = Feeds(spark, base)
    kept = case_plans.kept_cases(f.case_reports, f.census_population)
    pcr = case_plans.pcr_rollup_rows(f.lab_rollup, f.census_population)
    outbreaks = match_county(f.outbreaks, "county", county_lookup(census_table(f.census_population)))

    def daily(rows: DataFrame, date: str | Column, **measures: Column) -> DataFrame:
        """(date, one column per measure) with the day's sums."""
        return rows.groupBy((F.col(date) if isinstance(date, str) else date).alias("date")).agg(
            *[F.sum(value).cast("long").alias(name) for name, value in measures.items()])

    def one(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    parts = [
        daily(kept, "reporteddate", confirmed_cases=one(case_plans.is_confirmed()),
              probable_cases=one(case_plans.is_probable()), total_cases=one(case_plans.is_case())),
        daily(kept, "deathdate", deaths=one(case_plans.is_death())),
        daily(outbreaks, parse_us_date("first_case_date"), outbreaks=F.lit(1)),
        daily(pcr, "dateadded", pcr_tests=F.col("n_tests")),
        daily(facility_days(f.hospital_census), "day", hospital_patients=F.col("covid_pac")),
    ]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    newest = pcr.agg(F.max("dateadded").alias("newest")).scalar()
    aged = days.withColumn("age", F.datediff(newest, F.col("date")))

    def total(measure: str, first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age").between(first, last), F.col(measure))), F.lit(0))

    sums = aged.agg(*[F.struct(F.lit(m).alias("measure"), total(m, 0, 6).alias("current_7"),
                               total(m, 7, 13).alias("previous_7"), total(m, 0, 27).alias("last_28")).alias(m)
                      for m in MEASURES])
    table = sums.select(F.explode(F.array(*MEASURES)).alias("m")).select(
        "m.measure", "m.current_7", "m.previous_7", (F.col("m.current_7") / 7).alias("avg_7"),
        (F.col("m.last_28") / 28).alias("avg_28"))
    return table.withColumn("trend", trend("avg_7", "avg_28"))
