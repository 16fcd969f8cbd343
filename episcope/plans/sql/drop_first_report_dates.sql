WITH cty AS (SELECT DISTINCT county FROM census_population),
r AS (SELECT k.county, r.* EXCLUDE (county) FROM lab_rollup r
      JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county)) WHERE r.test_type = 'PCR'),
d AS (SELECT county, dateadded AS date, sum(n_tests) AS tested FROM r GROUP BY ALL),
k AS (SELECT *, dense_rank() OVER (PARTITION BY county ORDER BY date) AS rk FROM d)
SELECT county, date, rk::INT AS date_rank, tested::BIGINT AS tested FROM k WHERE rk >= 4
