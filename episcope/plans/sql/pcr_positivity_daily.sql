WITH cty AS (SELECT DISTINCT county FROM census_population),
r AS (SELECT k.county, r.* EXCLUDE (county) FROM lab_rollup r
      JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county)) WHERE r.test_type = 'PCR'),
d AS (SELECT county, dateadded AS date, greatest(sum(n_tests), max(total_confirmed_cases)) AS tested,
             max(total_confirmed_cases) AS positive FROM r GROUP BY ALL),
k AS (SELECT *, dense_rank() OVER (PARTITION BY county ORDER BY date) AS rk FROM d),
p AS (SELECT county, date, tested, positive,
             coalesce(100.0 * positive / nullif(tested, 0), 0) AS percent FROM k WHERE rk > 3)
SELECT county, date, tested::BIGINT AS tested, positive::BIGINT AS positive, percent,
       CASE WHEN count(*) OVER w = 7 THEN avg(percent) OVER w ELSE 0 END AS avg7
FROM p WINDOW w AS (PARTITION BY county ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
