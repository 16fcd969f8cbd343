WITH cty AS (SELECT DISTINCT county FROM census_population),
r AS (SELECT k.county, r.* EXCLUDE (county) FROM lab_rollup r
      JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county))),
l AS (SELECT county, max(dateadded) AS date FROM r GROUP BY county)
SELECT county, date,
  coalesce(sum(n_tests) FILTER (WHERE test_type = 'PCR'), 0)::BIGINT AS pcr_tests,
  coalesce(sum(n_tests) FILTER (WHERE test_type = 'antigen'), 0)::BIGINT AS antigen_tests,
  coalesce(sum(n_tests) FILTER (WHERE test_type = 'serology'), 0)::BIGINT AS serology_tests,
  max(total_confirmed_cases)::BIGINT AS confirmed_cases
FROM r JOIN l USING (county) WHERE r.dateadded = l.date GROUP BY county, date
