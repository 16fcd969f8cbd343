"""The publication run writes every table in both languages as one set."""

from __future__ import annotations

import os

from episcope.plans import publication, vaccines
from episcope.sources import tables


def test_publication_set_both_languages(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = os.path.join(scratch, "pub")
    run = {(r.table, r.language): r for r in publication.daily_publication_run(spark, base, root).collect()}
    names = set(publication.PUBLISHED) | set(publication.SHORT_RANGE)
    assert {t for t, _ in run} == names
    assert all((t, "es") in run and run[(t, "es")].rows == run[(t, "en")].rows for t in names)
    es = spark.read.options(header=True).csv(run[("case_demographics", "es")].path)
    assert "Dimension" in es.columns
    cats = {r[0] for r in es.select("Category").collect()}
    assert "Mujer" in cats and "Female" not in cats
    daily = spark.read.options(header=True).csv(run[("case_daily_counts", "es")].path)
    assert "Fecha" in daily.columns and "Muertes" in daily.columns
    assert tables.latest_path(spark, root) == os.path.dirname(os.path.dirname(run[("case_kpi_summary", "en")].path))


def test_short_range_copy_keeps_newest_dates_per_county(spark, scratch):
    from episcope.plans import labs
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    run = {(r.table, r.language): r
           for r in publication.daily_publication_run(spark, base, os.path.join(scratch, "pub")).collect()}
    short = spark.read.options(header=True).csv(run[("pcr_positivity_daily_30d", "en")].path)
    got = {(r["county"], r["date"]) for r in short.collect()}
    full = labs.pcr_positivity_daily(spark, base).select("county", "date").collect()
    by_county: dict[str, list] = {}
    for r in full:
        by_county.setdefault(r.county, []).append(r.date)
    want = {(c, d.isoformat()) for c, ds in by_county.items() for d in sorted(ds)[-30:]}
    assert got == want
    for name, (fn, _, _, keys) in publication.SHORT_RANGE.items():
        if "county" in fn(spark, base).columns:
            assert "county" in keys, name


def test_text_with_line_breaks_stays_one_row(spark, scratch):
    table = spark.createDataFrame([("a\nb", " 1.5"), ('say "no"', None)], "note string, n string")
    labels = spark.createDataFrame([("a\nb", "x\ny")], "term string, translation string")
    listing = publication.write_both_languages(table, "notes", scratch, labels)
    assert [(language, rows) for _, language, _, rows in listing] == [("en", 2), ("es", 2)]
    es = spark.read.options(**publication.CSV).csv(listing[1][2])
    assert {tuple(r) for r in es.collect()} == {("x\ny", " 1.5"), ('say "no"', None)}


def test_every_report_is_published():
    """Reports are the queries for readers; the others check feeds, list persons or rank places."""
    from episcope.plans import cases, hospital, labs, outbreaks, situation, vaccines, variants
    internal = {"bilingual_demographic_labels", "top_counties_by_incidence", "county_incidence_trend_fit", "age_specific_7day_rate",
                "cases_tests_daily_joined", "weekly_county_report", "case_rate_vs_coverage_by_age", "case_reporting_delay",
                "county_trend_turning_day", "infection_episodes", "case_nowcast", "drop_first_report_dates", "lab_rollup_validation",
                "persons_tested_weekly", "persons_tested_weekly_approx", "positivity_by_source_weekly", "lab_turnaround_weekly",
                "submitter_source_audit", "persons_tested_7day_approx", "surplus_dose_patients", "first_dose_only_persons",
                "clinic_daily_doses_last7", "top_clinics_by_month", "first_dose_age_quantiles_approx", "monthly_dose_statistics",
                "weekly_dose_blocks", "dose_milestones", "clinic_workload_7day", "facility_census_filled", "facility_census_backfilled"}
    queries = {name for module in (cases, hospital, labs, outbreaks, situation, vaccines, variants) for name, fn in vars(module).items()
               if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
               and list(getattr(fn, "__annotations__", {}))[:2] == ["spark", "base"] and fn.__annotations__["return"] == "DataFrame"}
    shared = {"rollup_rows", "specimens_by_source", "submitter_classes", "testing_rates", "lab_messages"}  # parts of several queries
    assert queries - internal - shared == set(publication.PUBLISHED) - {"monthly_bulletin"}


def test_tables_of_doses_start_from_the_doses_matched_once(spark, sf001, capsys):
    bases = [b.persist() for b in publication.shared_bases(spark, sf001)]
    try:
        for query in (vaccines.coverage_by_age, vaccines.vaccine_coverage_trend):
            query(spark, sf001).explain(True)
            optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
            outside = optimized.split("InMemoryRelation")[0]
            assert outside != optimized and "_ckey" not in outside  # counties are matched within the kept rows
    finally:
        for b in bases:
            b.unpersist()
