"""Approximate queries against brute-force exact answers on the same rows."""

from __future__ import annotations

import duckdb

from episcope.plans import labs, vaccines


def test_persons_approx_within_five_percent(spark, sf001):
    exact = {(r.county, r.week): r.persons for r in labs.persons_tested_weekly(spark, sf001).collect()}
    approx = {(r.county, r.week): r.persons_approx
              for r in labs.persons_tested_weekly_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_age_quartiles_within_one_percent_rank(spark, sf001):
    got = vaccines.first_dose_age_quantiles_approx(spark, sf001).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW immunizations AS SELECT * FROM read_parquet('{sf001}/immunizations.parquet')")
    con.execute(f"CREATE VIEW census_population AS SELECT * FROM read_parquet('{sf001}/census_population.parquet')")
    ages = con.execute("""
        WITH cty AS (SELECT DISTINCT county FROM census_population)
        SELECT k.county, date_trunc('month', try_strptime(vaccination_date, '%m/%d/%Y'))::DATE AS month,
               list(age_at_1stvaccination ORDER BY age_at_1stvaccination) AS ages
        FROM (SELECT DISTINCT * FROM immunizations) i
        JOIN cty k ON regexp_replace(lower(trim(i.patient_county)), ' county$', '') = lower(trim(k.county))
        WHERE dosage_num = 1 AND age_at_1stvaccination IS NOT NULL
          AND regexp_full_match(vaccination_date, '\\d{2}/\\d{2}/\\d{4}')
          AND try_strptime(vaccination_date, '%m/%d/%Y') IS NOT NULL
        GROUP BY ALL""").fetchall()
    exact = {(c, m): a for c, m, a in ages}
    assert {(r.county, r.month) for r in got} == set(exact)
    for r in got:
        a = exact[(r.county, r.month)]
        n = len(a)
        assert r.n == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in a
            lo = a.index(v)
            hi = n - 1 - a[::-1].index(v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + 1 + slack, (r, q)


def test_persons_sketch_path_within_five_percent(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {(r.county, r.week): r.persons for r in labs.persons_tested_weekly(spark, base).collect()}
    approx = {(r.county, r.week): r.persons_approx
              for r in labs.persons_tested_weekly_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    assert sum(1 for n in exact.values() if n >= 100) > 20
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_trailing_persons_within_five_percent_on_every_row(spark, sf001):
    con = duckdb.connect()
    for name in ("lab_tests", "census_population"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    exact = con.execute("""
        WITH t AS (SELECT k.county, dateadded AS d, lower(trim(result)) = 'positive' AS positive,
                          lower(trim(first_name)) || '|' || lower(trim(last_name)) || '|' || lower(trim(date_of_birth)) AS person
                   FROM lab_tests t JOIN (SELECT DISTINCT county FROM census_population) k ON lower(trim(t.county)) = lower(trim(k.county))),
        s AS (SELECT county, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM t WHERE person IS NOT NULL GROUP BY county)
        SELECT s.county, day, count(DISTINCT person), count(DISTINCT person) FILTER (positive)
        FROM s LEFT JOIN t ON s.county = t.county AND d BETWEEN day - 6 AND day GROUP BY ALL""").fetchall()
    found = {(r.county, r.date): (r.persons, r.positives) for r in labs.persons_tested_7day_approx(spark, sf001).collect()}
    assert len(found) == len(exact)
    for county, day, persons, positives in exact:
        for about, n in zip(found[county, day], (persons, positives)):
            assert abs(about - n) <= 0.05 * n, (county, day, about, n)
