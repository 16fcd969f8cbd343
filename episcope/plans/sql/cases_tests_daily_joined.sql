WITH {kept_cases},
c AS (SELECT county, reporteddate AS d, count(*) AS cases FROM kept
      WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL GROUP BY ALL),
t AS (SELECT k.county, r.dateadded AS d, sum(r.n_tests) AS pcr FROM lab_rollup r
      JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county)) WHERE r.test_type = 'PCR' GROUP BY ALL)
SELECT county, d AS date, coalesce(cases, 0)::BIGINT AS cases, coalesce(pcr, 0)::BIGINT AS pcr_tests,
       100.0 * coalesce(cases, 0) / nullif(coalesce(pcr, 0), 0) AS cases_per_100_tests
FROM c FULL JOIN t USING (county, d)
