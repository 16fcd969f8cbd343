WITH cty AS (SELECT DISTINCT county FROM census_population),
m AS (SELECT t.* EXCLUDE (county), t.county AS county_raw, k.county FROM lab_tests t
      JOIN cty k ON lower(trim(t.county)) = lower(trim(k.county))),
one AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY specimen_id
    ORDER BY first_name NULLS LAST, last_name NULLS LAST, date_of_birth NULLS LAST, dateadded NULLS LAST,
             resultdate NULLS LAST, collectiondate NULLS LAST, county_raw NULLS LAST, test_type NULLS LAST,
             result NULLS LAST, submitter NULLS LAST, sender NULLS LAST) AS rn FROM m) WHERE rn = 1)
SELECT county, dateadded AS date, test_type, count(*)::BIGINT AS tests,
       count(*) FILTER (WHERE lower(trim(result)) = 'positive')::BIGINT AS positives
FROM one GROUP BY ALL
