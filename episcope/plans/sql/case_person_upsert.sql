WITH cty AS (SELECT DISTINCT county FROM census_population),
d AS (SELECT DISTINCT * FROM case_reports),
s AS (SELECT profileid, count(*) AS reports, max(exported_at) AS last_exported_at FROM d GROUP BY profileid),
one AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY profileid ORDER BY reporteddate NULLS LAST, exported_at NULLS LAST,
    first_name NULLS LAST, last_name NULLS LAST, date_of_birth NULLS LAST, casestatus NULLS LAST, outcome NULLS LAST,
    county NULLS LAST, deathdate NULLS LAST, gender NULLS LAST, age_at_reported NULLS LAST,
    single_race_ethnicity_with_ciis NULLS LAST) AS rn FROM d) WHERE rn = 1)
SELECT o.profileid, o.reporteddate, o.casestatus, k.county, o.outcome, o.deathdate, o.exported_at,
       s.reports::BIGINT AS reports, s.last_exported_at
FROM one o JOIN s USING (profileid) LEFT JOIN cty k ON lower(trim(o.county)) = lower(trim(k.county))
