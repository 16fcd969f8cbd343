WITH cty AS (SELECT DISTINCT county FROM census_population),
good AS (SELECT * FROM case_reports
         WHERE profileid IS NOT NULL AND trim(profileid) <> '' AND reporteddate IS NOT NULL
           AND lower(trim(casestatus)) IN ('confirmed', 'probable')),
one AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY profileid ORDER BY reporteddate NULLS LAST, exported_at NULLS LAST,
    first_name NULLS LAST, last_name NULLS LAST, date_of_birth NULLS LAST, casestatus NULLS LAST, outcome NULLS LAST,
    county NULLS LAST, deathdate NULLS LAST, gender NULLS LAST, age_at_reported NULLS LAST,
    single_race_ethnicity_with_ciis NULLS LAST) AS rn FROM good) WHERE rn = 1)
SELECT o.profileid, trim(o.first_name) AS first_name, trim(o.last_name) AS last_name,
  coalesce(CASE WHEN regexp_full_match(o.date_of_birth, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.date_of_birth, '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(o.date_of_birth, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.date_of_birth, '%m/%d/%Y')::DATE END) AS date_of_birth,
  lower(trim(o.casestatus)) AS casestatus, coalesce(o.outcome = 'Patient died', false) AS died, k.county,
  o.reporteddate, o.deathdate, o.gender,
  CASE WHEN o.age_at_reported BETWEEN 0 AND 120 THEN o.age_at_reported END AS age_at_reported,
  o.single_race_ethnicity_with_ciis AS race_ethnicity, o.exported_at
FROM one o LEFT JOIN cty k ON lower(trim(o.county)) = lower(trim(k.county))
