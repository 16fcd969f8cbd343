WITH cty AS (SELECT DISTINCT county FROM census_population),
r AS (SELECT k.county, r.* EXCLUDE (county) FROM lab_rollup r
      JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county)) WHERE r.test_type = 'PCR'),
d AS (SELECT county, dateadded AS date, sum(n_tests) AS tested FROM r GROUP BY ALL),
pop AS (SELECT DISTINCT county, population FROM census_population WHERE dimension = 'total' AND category = 'All'),
a AS (SELECT county, date, tested, avg(tested) OVER (PARTITION BY county ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg7 FROM d)
SELECT county, date, tested::BIGINT AS tested, avg7, avg7 * 1000.0 / population AS rate FROM a JOIN pop USING (county)
