"""Persons linked across the case, lab and vaccination feeds.

The feeds share no identifier, so a person is first name, last name and date of
birth.  Every feed is reduced to one row per person before the feeds meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start, parse_iso_or_us_date, parse_mdy_padded
from ..functions.keys import text_key
from ..functions.rules import completes_series
from ..operators.dedup import distinct_rows
from ..sources.feeds import Feeds
from . import cases as case_plans

PERSON = ["first_name", "last_name", "date_of_birth"]
# Days from full vaccination until a case counts as a breakthrough.
PROTECTED_AFTER_DAYS = 14


def person_columns(prefix: str = "", birth: str = "date_of_birth") -> list[Column]:
    """The person of a row; blank names and unreadable birth dates are null."""
    names = [F.nullif(text_key(f"{prefix}{name}"), F.lit("")).alias(name) for name in PERSON[:2]]
    return [*names, parse_iso_or_us_date(birth).alias("date_of_birth")]


def vaccinated_persons(immunizations: DataFrame) -> DataFrame:
    """One row per person of the dose registry: ``doses`` and ``fully_vaccinated_on``."""
    done = F.when(completes_series(), parse_mdy_padded("vaccination_date"))
    read = ["patient_first_name", "patient_last_name", "patient_dob", "vaccination_date", "vaccination_code", "dosage_num"]
    return (distinct_rows(immunizations, read).select(*person_columns("patient_", "patient_dob"), done.alias("done"))
            .dropna(subset=PERSON).groupBy(*PERSON)
            .agg(F.count(F.lit(1)).alias("doses"), F.min("done").alias("fully_vaccinated_on")))


def breakthrough_cases_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Cases per county and month, and those at least 14 days after full vaccination."""
    f = Feeds(spark, base)
    kept = case_plans.kept_cases(f.case_reports, f.census_population)
    # counted per person and day first: cases without a usable person then are few rows in the join
    daily = (kept.where(case_plans.is_case() & F.col("reporteddate").isNotNull())
             .select("county", "reporteddate", *person_columns())
             .groupBy("county", "reporteddate", *PERSON).agg(F.count(F.lit(1)).alias("n")))
    linked = daily.join(vaccinated_persons(f.immunizations), PERSON, "left")
    late = F.datediff("reporteddate", "fully_vaccinated_on") >= PROTECTED_AFTER_DAYS
    monthly = linked.groupBy("county", month_start("reporteddate").alias("month")).agg(
        F.sum("n").alias("cases"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("breakthrough"))
    return monthly.withColumn("pct_breakthrough", F.col("breakthrough") * F.lit(100.0) / F.col("cases"))


def person_linked_history(spark: SparkSession, base: str) -> DataFrame:
    """Cases, tests and doses of every person found in any feed, with their first dates."""
    f = Feeds(spark, base)
    reports = (f.case_reports.select(*person_columns(), "profileid", "reporteddate").dropna(subset=PERSON)
               .groupBy(*PERSON, "profileid").agg(F.min("reporteddate").alias("first"))
               .groupBy(*PERSON).agg(F.count("profileid").alias("cases"), F.min("first").alias("first_case_date")))
    positive = F.coalesce(text_key("result") == "positive", F.lit(False)) & F.col("specimen_id").isNotNull()
    tests = (f.lab_tests.select(*person_columns(), "specimen_id", positive.cast("int").alias("positive"))
             .dropna(subset=PERSON).groupBy(*PERSON, "specimen_id").agg(F.max("positive").alias("positive"))
             .groupBy(*PERSON).agg(F.count("specimen_id").alias("tests"), F.sum("positive").alias("positive_tests")))
    every = (reports.unionByName(tests, allowMissingColumns=True)
             .unionByName(vaccinated_persons(f.immunizations), allowMissingColumns=True))
    counts = ["cases", "tests", "positive_tests", "doses"]
    return every.groupBy(*PERSON).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[F.min(c).alias(c) for c in ("first_case_date", "fully_vaccinated_on")])
