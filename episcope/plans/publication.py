"""Daily publication run: every published indicator table, in two languages.

Each table is computed once from the feeds and written as CSV (header row,
``NA`` for nulls) in English; the second-language copy is made from the
written English files, translating headers and category values through the
label table (unmapped text passes through), so nothing is computed twice.
All tables of a run land in one new version folder of the publication set,
published by a manifest line only when every file is written; the previous
set stays in force until then.

Most tables start from the same person-level bases (cases one per person,
registry rows once each, and of these the doses in census counties).  The run
persists those bases once; Spark's cache manager substitutes them into every
table's plan that contains the same subtree, so the raw feeds are scanned,
deduplicated and matched once per run rather than once per table.  The tables
are independent, so their jobs are submitted from a few threads and share the
executors.
"""

from __future__ import annotations

import string
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import distinct_rows
from ..operators.lookup import census_table
from ..operators.rolling import latest_n
from ..sources import tables
from ..sources.feeds import Feeds
from . import bulletin, cases, hospital, labs, outbreaks, situation, vaccines, variants
from .ingest import output_root

# Text may hold quotes, line breaks and leading spaces.
CSV = {"header": "true", "nullValue": "NA", "escape": '"', "multiLine": "true",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Published tables: name -> query.  Newest-first daily series also get a
# short-range copy (name -> (query, date column, newest dates kept per group,
# group columns)).
PUBLISHED = {
    "case_daily_counts": cases.case_daily_counts,
    "case_daily_counts_last_30_days": cases.case_daily_counts_last_30_days,
    "case_kpi_summary": cases.case_kpi_summary,
    "case_demographics": cases.case_demographics,
    "case_census_comparison": cases.case_census_comparison,
    "monthly_case_age_crosstab": cases.monthly_case_age_crosstab,
    "incidence_7day_per_100k": cases.incidence_7day_per_100k,
    "monthly_mean_incidence": cases.monthly_mean_incidence,
    "age_rate_30day_window": cases.age_rate_30day_window,
    "race_specific_7day_rate": cases.race_specific_7day_rate,
    "period_comparison_7v28": cases.period_comparison_7v28,
    "period_descriptive_stats": cases.period_descriptive_stats,
    "two_period_regression": cases.two_period_regression,
    "pcr_positivity_daily": labs.pcr_positivity_daily,
    "pcr_positivity_7day": labs.pcr_positivity_7day,
    "testing_rate_per_1k": labs.testing_rate_per_1k,
    "diagnostic_tests_by_type": labs.diagnostic_tests_by_type,
    "latest_day_lab_report": labs.latest_day_lab_report,
    "tests_by_source_daily": labs.tests_by_source_daily,
    "hospital_occupancy_daily": hospital.hospital_occupancy_daily,
    "hospital_occupancy_alert": hospital.hospital_occupancy_alert,
    "unparsable_census_dates": hospital.unparsable_census_dates,
    "vaccine_dose_ladder_summary": vaccines.vaccine_dose_ladder_summary,
    "vaccine_coverage_levels": vaccines.vaccine_coverage_levels,
    "vaccine_coverage_alert": vaccines.vaccine_coverage_alert,
    "vaccine_coverage_trend": vaccines.vaccine_coverage_trend,
    "daily_completion_cumulative": vaccines.daily_completion_cumulative,
    "monthly_completion_cumulative": vaccines.monthly_completion_cumulative,
    "coverage_by_age": vaccines.coverage_by_age,
    "coverage_by_race": vaccines.coverage_by_race,
    "coverage_by_race_3group": vaccines.coverage_by_race_3group,
    "coverage_by_zip": vaccines.coverage_by_zip,
    "coverage_time_series_by_age": vaccines.coverage_time_series_by_age,
    "coverage_time_series_by_race": vaccines.coverage_time_series_by_race,
    "coverage_time_series_by_zip": vaccines.coverage_time_series_by_zip,
    "doses_by_product_day": vaccines.doses_by_product_day,
    "outbreaks_by_month": outbreaks.outbreaks_by_month,
    "outbreak_list_export": outbreaks.outbreak_list_export,
    "milestone_alert_table": outbreaks.milestone_alert_table,
    "milestone_chart_series": outbreaks.milestone_chart_series,
    "situation_summary_all_counties": situation.situation_summary_all_counties,
    "monthly_case_sex_race_crosstab": cases.monthly_case_sex_race_crosstab,
    "alert_episodes": cases.alert_episodes,
    "vaccine_counts_table": vaccines.vaccine_counts_table,
    "race_coverage_chart": vaccines.race_coverage_chart,
    "hospital_admissions_weekly": hospital.hospital_admissions_weekly,
    "variant_case_counts": variants.variant_case_counts,
    "monthly_bulletin": bulletin.bulletin_table,
}
SHORT_RANGE = {
    "pcr_positivity_daily_30d": (labs.pcr_positivity_daily, "date", 30, ("county",)),
    "hospital_occupancy_daily_56d": (hospital.hospital_occupancy_daily, "date", 56, ()),
}


def header_label(column: str) -> str:
    """Display header of a column name: ``confirmed_cases`` -> ``Confirmed Cases``."""
    return string.capwords(column.replace("_", " "))


def translate_table(df: DataFrame, translations: DataFrame, text_columns: list[str]) -> DataFrame:
    """Second-language copy of a published table.

    Each value of ``text_columns`` that has a translation is replaced, others
    pass through; headers are translated the same way from their display labels.
    """
    labels = translations.select("term", "translation").dropDuplicates(["term"])
    out = df
    for c in text_columns:
        names = labels.select(F.col("term").alias(c), F.col("translation").alias("_label"))
        out = out.join(names, c, "left").withColumn(c, F.coalesce("_label", c)).drop("_label")
    headers = {c: header_label(c) for c in df.columns}
    known = {r.term: r.translation for r in labels.where(F.col("term").isin(*headers.values())).collect()}
    return _newest_first(out.select(df.columns)).withColumnsRenamed({c: known.get(h, h) for c, h in headers.items()})


def _newest_first(df: DataFrame) -> DataFrame:
    date_cols = [c for c in ("date", "week", "month") if c in df.columns]
    return df.orderBy(F.col(date_cols[0]).desc()) if date_cols else df


def shared_bases(spark: SparkSession, base: str) -> list[DataFrame]:
    """The person-level frames most published tables start from, as the queries build them."""
    f = Feeds(spark, base)
    return [cases.kept_cases(f.case_reports, f.census_population),
            distinct_rows(f.immunizations, vaccines.PUBLISHED_COLUMNS),
            vaccines.kept_doses(f.immunizations, census_table(f.census_population))]


def write_both_languages(table: DataFrame, name: str, version: str,
                         translations: DataFrame) -> list[tuple[str, str, str, int]]:
    """Write one table in English, then its translation from what was written: (table, language, folder, rows) of both."""
    en, es = f"{version}/en/{name}", f"{version}/es/{name}"
    _newest_first(table).write.mode("errorifexists").options(**CSV).csv(en)
    written = table.sparkSession.read.options(**CSV).csv(en)
    text_columns = [c for c, kind in table.dtypes if kind == "string"]
    translate_table(written, translations, text_columns).write.mode("errorifexists").options(**CSV).csv(es)
    rows = written.count()
    return [(name, "en", en, rows), (name, "es", es, rows)]


def daily_publication_run(spark: SparkSession, base: str, root: str | None = None,
                          parallel: int = 8) -> DataFrame:
    """Rebuild every published table from the feeds under ``base`` in both languages.

    Returns the run's manifest: one row per table and language with its
    folder and row count.  ``parallel`` is the number of tables in flight.
    """
    root = root or output_root(spark, base, "publication")
    translations = Feeds(spark, base).label_translations
    stamp, seq = tables._now()
    version = f"{root.rstrip('/')}/v{seq}"
    jobs = {name: fn for name, fn in PUBLISHED.items()}
    for name, (fn, col, n, keys) in SHORT_RANGE.items():
        jobs[name] = (lambda fn=fn, col=col, n=n, keys=keys:
                      lambda s, b: latest_n(fn(s, b), col, n, list(keys)))()

    def publish(name: str) -> list[tuple[str, str, str, int]]:
        return write_both_languages(jobs[name](spark, base), name, version, translations)

    bases = [b.persist(StorageLevel.MEMORY_AND_DISK) for b in shared_bases(spark, base)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            listing = [row for rows in pool.map(publish, jobs) for row in rows]
    finally:
        for b in bases:
            b.unpersist()
    run = spark.createDataFrame(listing, "table string, language string, path string, rows long")
    entry = spark.createDataFrame([("publication", seq, version, stamp, len(listing))], tables.MANIFEST)
    entry.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_manifest")
    return run
