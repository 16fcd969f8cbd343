"""Published reports on small feeds written for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import os
import random
import re

import pytest

from episcope.operators.dedup import distinct_rows
from episcope.plans import bulletin, cases, identity, labs, outbreaks, situation, vaccines
from episcope.sources import tables

D = dt.date
PFIZER, JANSSEN = "COVID-19 mRNA (PFR)", "COVID-19 Vector-NR (JSN)"


@pytest.fixture()
def feeds(spark, scratch, sf001):
    """Writes a feed with the real table's columns; columns that a row leaves out are null."""
    def write(**tables) -> str:
        for name, rows in tables.items():
            schema = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).schema
            data = [tuple(row.get(column) for column in schema.names) for row in rows]
            spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def people(county, dimension, **categories):
    return [{"county": county, "dimension": dimension, "category": c, "population": n} for c, n in categories.items()]


def test_situation_periods_end_at_the_newest_pcr_date(spark, feeds):
    def case(person, day, status="Confirmed", **more):
        return {"profileid": person, "county": " asper ", "casestatus": status, "reporteddate": day, **more}

    base = feeds(
        census_population=people("Asper", "total", All=1000),
        case_reports=[case("a", D(2021, 3, 14)), case("a", D(2021, 3, 20)), case("b", D(2021, 3, 8), " PROBABLE"),
                      case("c", D(2021, 3, 7)), case("d", D(2021, 2, 15)), case("e", D(2021, 2, 14)),
                      case("f", D(2021, 3, 15)), case("g", None, outcome="Patient died", deathdate=D(2021, 3, 1))],
        outbreaks=[{"county": "Asper", "first_case_date": "3/9/2021"}, {"county": "Elsewhere", "first_case_date": "3/9/2021"},
                   {"county": "Asper", "first_case_date": "2021-03-09"}],
        lab_rollup=[{"county": "Asper", "test_type": "PCR", "dateadded": D(2021, 3, 14), "n_tests": 5}] * 2
        + [{"county": "Asper", "test_type": "antigen", "dateadded": D(2021, 4, 1), "n_tests": 9}],
        hospital_census=[{"facility_id": 1, "date": "3/14/2021", "total_beds_occ": 9, "covid_pac": 4},
                         {"facility_id": 1, "date": "3/14/2021", "total_beds_occ": 8, "covid_pac": 7}])
    got = {r.measure: (r.current_7, r.previous_7, round(r.avg_28 * 28), r.trend)
           for r in situation.situation_summary_all_counties(spark, base).collect()}
    assert got == {"confirmed_cases": (1, 1, 3, "Increasing"), "probable_cases": (1, 0, 1, "Increasing"),
                   "total_cases": (2, 1, 4, "Increasing"), "deaths": (0, 1, 1, "Decreasing"),
                   "outbreaks": (1, 0, 1, "Increasing"), "pcr_tests": (10, 0, 10, "Increasing"),
                   "hospital_patients": (4, 0, 4, "Increasing")}


def test_vaccine_counts_of_seniors_and_of_a_county_without_doses(spark, feeds):
    def dose(person, code, number, age):
        return {"patient_id": person, "patient_county": "ASPER County", "vaccination_code": code, "dosage_num": number,
                "age_at_1stvaccination": age}

    ages = {"70-79": 30, "80+": 10}
    base = feeds(census_population=people("Asper", "age_group", **ages) + people("Birch", "age_group", **{"0-11": 5}),
                 immunizations=[dose(1, PFIZER, 1, 71), dose(1, PFIZER, 2, 71), dose(1, PFIZER, 2, 71),
                                dose(2, JANSSEN, 2, 80), dose(3, PFIZER, 1, 30), dose(4, JANSSEN, 1, 69)])
    got = {(r.county, r.label.split(" (")[0]): (r["count"], r.percentage, r.display)
           for r in vaccines.vaccine_counts_table(spark, base).collect()}
    assert got == {("Asper", "Fully Vaccinated Residents"): (2, None, "2"),
                   ("Asper", "Fully Vaccinated Residents 70+"): (2, 5.0, "2 (5%)"),
                   ("Asper", "Partially Vaccinated Residents"): (1, None, "1"),
                   ("Asper", "Total Doses Delivered"): (4, None, "4"),
                   ("Birch", "Fully Vaccinated Residents"): (0, None, "0"),
                   ("Birch", "Fully Vaccinated Residents 70+"): (0, 0.0, "0 (0%)"),
                   ("Birch", "Partially Vaccinated Residents"): (0, None, "0"),
                   ("Birch", "Total Doses Delivered"): (0, None, "0")}


def test_milestone_chart_bounds_and_latest_lab_day(spark, feeds):
    def tests(day, n, positive, kind="PCR"):
        return {"county": "Asper", "test_type": kind, "dateadded": day, "n_tests": n, "total_confirmed_cases": positive}

    base = feeds(census_population=people("Asper", "total", All=1000),
                 case_reports=[{"profileid": p, "county": "Asper", "casestatus": "confirmed", "reporteddate": D(2021, 1, d)}
                               for p, d in (("a", 1), ("b", 2))],
                 lab_rollup=[tests(D(2021, 1, 1), 10, 1), tests(D(2021, 1, 2), 30, 3), tests(D(2021, 1, 2), 4, 3, "antigen")])
    got = {(r.series, r.date.day): (r.value, r.target_1, r.target_3, r.axis_max)
           for r in outbreaks.milestone_chart_series(spark, base).collect()}
    assert got == {("incidence", 1): (100.0, 100.0, 500.0, 800.0),
                   ("positivity", 1): (10.0, 5.0, 10.0, 12.0), ("positivity", 2): (10.0, 5.0, 10.0, 12.0),
                   ("testing", 1): (10.0, 0.75, None, 32.0), ("testing", 2): (20.0, 0.75, None, 32.0)}
    assert [tuple(r) for r in labs.latest_day_lab_report(spark, base).collect()] == [
        ("Asper", D(2021, 1, 2), 30, 4, 0, 3)]


def dose_rows(*days, clinic="c", county="Asper"):
    return [{"patient_id": f"p{i:05}", "patient_county": county, "vaccination_code": PFIZER, "dosage_num": 1, "clinic_id": clinic,
             "vaccination_date": day.strftime("%m/%d/%Y")} for i, day in enumerate(days)]


def test_milestones_name_the_dose_and_the_days_since_the_last(spark, feeds):
    doses = dose_rows(*[D(2021, 1, 1)] * 3, *[D(2021, 1, 5)] * 2, D(2021, 2, 1))
    base = feeds(census_population=people("Asper", "total", All=1000), immunizations=[*doses, *doses[:2], *dose_rows(D(2021, 1, 1), county="x")])
    found = vaccines.dose_milestones(spark, base, every=2).orderBy("milestone").collect()
    assert [(r.milestone, r.date, r.patient_id, r.days_taken) for r in found] == [
        (2, D(2021, 1, 1), "p00001", 0), (4, D(2021, 1, 5), "p00003", 4), (6, D(2021, 2, 1), "p00005", 27)]


def test_milestones_among_tied_repeated_and_nameless_doses(spark, feeds):
    first, second, third = dose_rows(*[D(2021, 1, 1)] * 3)
    nameless = {**third, "patient_id": None, "dosage_num": None}
    other = {**first, "clinic_id": "b", "vaccination_code": "other"}   # the same person, day and dose at an earlier clinic
    unread = {**first, "vaccination_date": "1/1/2021"}
    base = feeds(census_population=people("Asper", "total", All=1000), immunizations=[nameless, second, first, other, first, unread])
    found = vaccines.dose_milestones(spark, base, every=1).orderBy("milestone").collect()
    assert [(r.milestone, r.patient_id, r.dosage_num, r.vaccination_code) for r in found] == [
        (1, "p00000", 1, "other"), (2, "p00000", 1, PFIZER), (3, "p00001", 1, PFIZER), (4, None, None, PFIZER)]


def test_doses_without_an_age_leave_the_calendar_alone(spark, feeds):
    doses = [{**dose, "age_at_1stvaccination": age} for dose, age in zip(dose_rows(*(D(2021, 1, d) for d in (1, 3, 4, 9))), (None, 25, 25, None))]
    base = feeds(census_population=people("Asper", "age_group", **{"20-29": 10}), immunizations=doses)
    found = vaccines.coverage_time_series_by_age(spark, base).orderBy("date").collect()
    assert [(r.date.day, r.first_cum, r.atleast1_pct) for r in found] == [(3, 1, 10.0), (4, 2, 20.0)]


def test_workload_counts_calendar_days_not_open_days(spark, feeds):
    base = feeds(immunizations=dose_rows(D(2021, 1, 1), D(2021, 1, 1), D(2021, 1, 7), D(2021, 1, 8), D(2021, 3, 1)))
    found = vaccines.clinic_workload_7day(spark, base).orderBy("date").collect()
    assert [(r.date.day, r.doses, r.doses_7d, r.open_days_7d, r.busiest) for r in found] == [
        (1, 2, 2, 1, False), (7, 1, 3, 2, True), (8, 1, 2, 2, False), (1, 1, 1, 1, False)]


def test_submitters_before_and_from_their_first_day(spark, feeds):
    def test(number, name, day):
        return {"specimen_id": number, "submitter": name, "collectiondate": day}

    base = feeds(submitter_sources=[{"submitter": "LAB A", "source_class": "laboratory", "active_from": D(2021, 1, 5)},
                                    {"submitter": "LAB B", "source_class": "laboratory", "active_from": D(2021, 1, 5)}],
                 lab_tests=[test(1, " lab a", D(2021, 1, 4)), test(2, "Lab A", D(2021, 1, 5)), test(2, "Lab A", D(2021, 1, 5)),
                            test(3, "LAB A", None), test(4, "new ", D(2021, 1, 9)), test(5, "  ", D(2021, 1, 9)), test(6, None, None)])
    found = {r.submitter: (r.source_class, r.tests, r.in_force, r.too_early, r.first_test) for r in labs.submitter_source_audit(spark, base).collect()}
    assert found == {"LAB A": ("laboratory", 3, 1, 1, D(2021, 1, 4)), "LAB B": ("laboratory", 0, 0, 0, None),
                     "NEW": (None, 1, 0, 0, D(2021, 1, 9))}


def test_infections_begin_ninety_days_after_the_first_report(spark, feeds):
    first = D(2021, 1, 1)
    base = feeds(case_reports=[{"profileid": "a", "casestatus": " Confirmed", "reporteddate": first + dt.timedelta(days)}
                               for days in (0, 0, 60, 89, 90, 179, 180)]
                 + [{"profileid": "b", "casestatus": "suspect", "reporteddate": first}, {"profileid": "c", "casestatus": "probable"}])
    found = cases.infection_episodes(spark, base).orderBy("episode").collect()
    assert [(r.profileid, r.episode, (r.last_day - r.first_day).days, r.report_days, r.days_since_previous) for r in found] == [
        ("a", 1, 89, 3, None), ("a", 2, 89, 2, 90), ("a", 3, 0, 1, 90)]


def test_a_trend_that_turns_on_a_known_day(spark, feeds):
    counts = [*range(1, 12), *range(10, 1, -1)]  # rises for eleven days, then falls
    base = feeds(census_population=people("Asper", "total", All=1000), case_reports=[
        {"profileid": f"{day}-{i}", "county": "Asper", "casestatus": "confirmed", "reporteddate": D(2021, 3, 1) + dt.timedelta(day)}
        for day, n in enumerate([*counts, 5]) for i in range(n)])
    turn = cases.county_trend_turning_day(spark, base).first()
    assert (turn.turning_day, round(turn.slope_before, 9), round(turn.slope_after, 9)) == (D(2021, 3, 11), 1.0, -1.0)


def test_late_reports_are_expected_from_the_delays_seen(spark, feeds):
    def case(i, age, delay):
        day = D(2021, 6, 15) - dt.timedelta(age)
        return {"profileid": str(i), "county": "Asper", "casestatus": "confirmed", "reporteddate": day,
                "exported_at": dt.datetime.combine(day + dt.timedelta(delay), dt.time(23, 59), dt.timezone.utc)}

    # of the cases of ten days ago, half came a day late; today's late ones are still out
    base = feeds(census_population=people("Asper", "total", All=1000),
                 case_reports=[case(i, 10, i % 2) for i in range(8)] + [case(10 + i, 0, i % 2) for i in range(4)])
    found = {r.date.day: (r.known, r.final, r.complete, r.expected) for r in cases.case_nowcast(spark, base).collect()}
    assert found == {5: (8, 8, 1.0, 8.0), 15: (2, 4, 0.5, 4.0)}


def test_alert_levels_last_until_they_change(spark, feeds):
    def reports(day, n):
        return [{"profileid": f"{day}-{i}", "county": "Asper", "casestatus": "confirmed", "reporteddate": D(2021, 1, day)} for i in range(n)]

    base = feeds(census_population=people("Asper", "total", All=1000), case_reports=[*reports(1, 1), *reports(3, 1), *reports(20, 1)])
    found = cases.alert_episodes(spark, base).orderBy("first_day").collect()
    assert [(r.first_day.day, r.last_day.day, r.days, r.level[:11], r.peak_rate, r.peak_day.day) for r in found] == [
        (1, 2, 2, "Level Green", 100.0, 1), (3, 7, 5, "Level Blue:", 200.0, 3), (8, 19, 12, "Level Green", 100.0, 8)]


def test_bulletin_text_has_a_common_width(spark, feeds, scratch):
    def case(person, day):
        return {"profileid": person, "county": "Asper", "casestatus": "confirmed", "reporteddate": day}

    base = feeds(census_population=people("Asper", "total", All=800) + people("Asper", "age_group", **{"20-29": 3}),
                 case_reports=[case("a", D(2021, 3, 1)), case("b", D(2021, 4, 1)), case("c", D(2021, 4, 2))],
                 outbreaks=[{"county": "Asper", "first_case_date": "3/9/2021"}],
                 immunizations=[{**dose_rows(D(2021, 5, 1))[0], "dosage_num": 2}])
    found = bulletin.monthly_bulletin(spark, base, f"{scratch}/bulletin").orderBy("month").collect()
    assert [tuple(r) for r in found] == [("Asper", "03-2021", 1, 1, " 28.2", None), ("Asper", "04-2021", 0, 2, "125.0", None),
                                         ("Asper", "05-2021", None, None, None, "33.3")]
    lines = spark.read.text(tables.latest_path(spark, f"{scratch}/bulletin")).collect()
    assert {r.value for r in lines} >= {"county,month,outbreaks,cases,incidence,vaccinated", "Asper,05-2021,NA,NA,NA,33.3"}


def record(number, first, last, born, feed="lab", result="Positive"):
    """Names made up for the tests."""
    return {"record_id": number, "first_name": first, "last_name": last, "date_of_birth": born, "feed": feed, "result": result}


def test_misspelt_names_are_one_person_and_twins_are_not(spark, feeds):
    base = feeds(person_records=[
        record(5, "Anna", "Keller", "1980-03-04"), record(2, " ANA", "Kellers", "03/04/1980", "case"), record(9, "Ane", "Kelers", "1980-03-04"),
        record(3, "Anna", "Keller", "1980-04-03"), record(4, "Otto", "Keller", "1980-03-04"), record(6, "Anna", "Keller", "1981-03-04"),
        record(7, "", "Keller", "1980-03-04"), record(8, "Anna", "Keller", "00/00/0000"), record(10, "Li", "Wu", "1990-01-01"),
        record(11, "L", "W", "1990-01-01"), record(12, "Lu", "Wo", "1990-01-01"), record(13, "Bo", "Xi", "1990-01-01")])
    found = {r.record_id: (r.person_id, r.records) for r in identity.person_identity_groups(spark, base).collect()}
    assert found == {**{i: (2, 4) for i in (2, 3, 5, 9)}, **{i: (10, 3) for i in (10, 11, 12)}, **{i: (i, 1) for i in (4, 6, 7, 8, 13)}}
    missing = {r.person_id: r.positive_tests for r in identity.unreported_positive_tests(spark, base).collect()}
    assert missing == {4: 1, 6: 1, 7: 1, 8: 1, 10: 3, 13: 1}


@functools.cache
def edits(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))


def test_similar_names_match_a_comparison_of_all(spark, feeds):
    rng = random.Random(4)
    rows = [record(i, *("".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in "12"), f"1980-0{rng.choice('12')}-0{rng.choice('12')}")
            for i in range(150)]
    group = {i: i for i in range(len(rows))}
    for a, b in itertools.combinations(rows, 2):
        n = edits(a["first_name"], b["first_name"]) + edits(a["last_name"], b["last_name"])
        born, other = a["date_of_birth"], b["date_of_birth"]
        if born == other and n <= 2 or not n and born[5:7] == other[8:] and born[8:] == other[5:7]:
            low, high = sorted((group[a["record_id"]], group[b["record_id"]]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = identity.person_identity_groups(spark, feeds(person_records=rows)).collect()
    assert len(set(group.values())) > 20 and {r.record_id: r.person_id for r in found} == group


def test_persons_are_matched_without_sending_a_table_to_every_executor(spark, feeds, capsys):
    rows = [record(1, "Anna", "Keller", "1980-03-04"), record(2, "Ana", "Keller", "1980-03-04")]
    identity._similar(spark.createDataFrame([(1, "anna", "keller", D(1980, 3, 4)), (2, "ana", "keller", D(1980, 3, 4))],
                                            "node long, first string, last string, born date")).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
    assert {r.person_id for r in identity.person_identity_groups(spark, feeds(person_records=rows)).collect()} == {1}


@pytest.mark.parametrize("query", [
    "coverage_by_zip",
    "clinic_daily_doses_last7",
    "clinic_workload_7day",
    "coverage_by_age",
    "monthly_dose_statistics",
    "surplus_dose_patients",
    "top_clinics_by_month",
    "vaccine_counts_table",
    "vaccine_coverage_alert",
    "vaccine_coverage_levels",
    "vaccine_coverage_trend",
    "vaccine_dose_ladder_summary",
    "weekly_dose_blocks",
    "dose_milestones",
    "coverage_by_race",
    "coverage_by_race_3group",
    "race_coverage_chart",
])
def test_repeated_doses_are_found_without_the_columns_nobody_reads(spark, feeds, capsys, query):
    base = feeds(census_population=people("Asper", "total", All=800), immunizations=dose_rows(D(2021, 5, 1)))
    getattr(vaccines, query)(spark, base).explain()
    held = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate(keys=" in line or "Sort [" in line]
    assert held and not any("patient_address" in line for line in held)


@pytest.mark.parametrize("query", [
    "coverage_by_age",
    "clinic_daily_doses_last7",
    "clinic_workload_7day",
    "monthly_dose_statistics",
    "surplus_dose_patients",
    "top_clinics_by_month",
    "vaccine_counts_table",
    "vaccine_coverage_alert",
    "vaccine_coverage_levels",
    "vaccine_coverage_trend",
    "vaccine_dose_ladder_summary",
    "weekly_dose_blocks",
    "coverage_by_race",
    "coverage_by_race_3group",
    "race_coverage_chart",
])
def test_no_task_holds_the_doses_it_reads(spark, feeds, capsys, query):
    base = feeds(census_population=people("Asper", "total", All=800), immunizations=dose_rows(D(2021, 5, 1)))
    getattr(vaccines, query)(spark, base).explain()
    # Rows that are compared before they are dealt have an exchange that Spark adds by itself (ENSURE_REQUIREMENTS).
    assert set(re.findall(r"hashpartitioning\(_row.*?\), (\w+)", capsys.readouterr().out)) == {"REPARTITION_BY_NUM"}


def test_repeats_are_sought_in_more_partitions_of_a_larger_table(spark, capsys):
    few, many = (distinct_rows(spark.range(0, 400, 1, splits).selectExpr("id % 100 AS n", "1 AS one"), ["n"]) for splits in (2, 20))
    few.explain()
    many.explain()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(_row\S*, (\d+)\)", capsys.readouterr().out)]
    assert len(parts) == 2 and parts[1] == 10 * parts[0]
    assert sorted(r.n for r in many.collect()) == [*range(100)]


def test_doses_that_differ_in_any_column_count_each(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 1), (None, "a", 1), ("a", "", 1)], "one string, other string, n int")
    assert [r.n for r in distinct_rows(rows, ["n"]).collect()] == [1, 1, 1]
