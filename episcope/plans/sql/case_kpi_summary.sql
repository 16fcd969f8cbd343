WITH {kept_cases},
k AS (
  SELECT county,
         count(*) FILTER (WHERE lower(trim(casestatus)) = 'confirmed') AS c,
         count(*) FILTER (WHERE lower(trim(casestatus)) = 'probable') AS p,
         count(*) FILTER (WHERE outcome = 'Patient died') AS d
  FROM kept GROUP BY county),
t AS (
  SELECT county, sum(total_tests) AS pcr FROM (
    SELECT DISTINCT k.county, r.lab_id, r.dateadded, r.total_tests
    FROM lab_rollup r JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county))
    WHERE r.test_type = 'PCR') GROUP BY county)
SELECT county, coalesce(c, 0)::BIGINT AS confirmed_cases, coalesce(p, 0)::BIGINT AS probable_cases,
       coalesce(d, 0)::BIGINT AS deaths, coalesce(pcr, 0)::BIGINT AS pcr_tests
FROM cty LEFT JOIN k USING (county) LEFT JOIN t USING (county)
