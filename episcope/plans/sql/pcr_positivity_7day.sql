WITH cty AS (SELECT DISTINCT county FROM census_population),
r AS (SELECT k.county, r.* EXCLUDE (county) FROM lab_rollup r
      JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county)) WHERE r.test_type = 'PCR'),
d AS (SELECT county, dateadded AS date, greatest(sum(n_tests), max(total_confirmed_cases)) AS tested,
             max(total_confirmed_cases) AS positive FROM r GROUP BY ALL),
w AS (SELECT county, date, sum(tested) OVER w AS t7, sum(positive) OVER w AS p7 FROM d
      WINDOW w AS (PARTITION BY county ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
x AS (SELECT *, coalesce(100.0 * p7 / nullif(t7, 0), 0) AS rate FROM w)
SELECT county, date, t7::BIGINT AS tests_7d, p7::BIGINT AS positive_7d, rate,
       max(rate) OVER (PARTITION BY county) + 2 AS axis_max FROM x
