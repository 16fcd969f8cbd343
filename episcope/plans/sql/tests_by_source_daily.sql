WITH cty AS (SELECT DISTINCT county FROM census_population),
m AS (SELECT t.* EXCLUDE (county), t.county AS county_raw, k.county FROM lab_tests t
      JOIN cty k ON lower(trim(t.county)) = lower(trim(k.county))
      WHERE t.test_type = 'PCR' AND t.resultdate IS NOT NULL AND t.resultdate <> ''),
one AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(first_name)), lower(trim(last_name)),
                                            lower(trim(date_of_birth)), dateadded
    ORDER BY specimen_id, first_name NULLS LAST, last_name NULLS LAST, date_of_birth NULLS LAST,
             resultdate NULLS LAST, collectiondate NULLS LAST, county_raw NULLS LAST, test_type NULLS LAST,
             result NULLS LAST, submitter NULLS LAST, sender NULLS LAST) AS rn FROM m) WHERE rn = 1),
cl AS (SELECT one.county, one.dateadded, s.source_class FROM one
       JOIN submitter_sources s ON lower(trim(s.submitter)) = lower(trim(one.submitter))),
spine AS (SELECT county, unnest(generate_series(min(dateadded), max(dateadded), INTERVAL 1 DAY))::DATE AS date
          FROM cl GROUP BY county),
grid AS (SELECT * FROM spine, (VALUES ('laboratory'), ('point of care')) v(source_class)),
cnt AS (SELECT county, dateadded AS date, source_class, count(*) AS n FROM cl GROUP BY ALL)
SELECT county, date, source_class, coalesce(n, 0)::BIGINT AS tests
FROM grid LEFT JOIN cnt USING (county, date, source_class)
