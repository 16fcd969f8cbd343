WITH {kept_cases},
daily AS (
  SELECT county, reporteddate AS d, count(*) AS n FROM kept
  WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL GROUP BY ALL),
spine AS (SELECT county, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM daily GROUP BY county),
dense AS (
  SELECT s.county, s.d, sum(coalesce(n, 0)) OVER (PARTITION BY s.county ORDER BY s.d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
         max(s.d) OVER (PARTITION BY s.county) AS last_d
  FROM spine s LEFT JOIN daily USING (county, d)),
pop AS (SELECT DISTINCT county, population FROM census_population WHERE dimension = 'total' AND category = 'All'),
inc AS (SELECT county, d AS date, c7 * 100000.0 / population AS v FROM dense JOIN pop USING (county) WHERE d < last_d
        QUALIFY row_number() OVER (PARTITION BY county ORDER BY d DESC) = 1),
r AS (SELECT k.county, r.* EXCLUDE (county) FROM lab_rollup r JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county)) WHERE r.test_type = 'PCR'),
pd AS (SELECT county, dateadded AS date, greatest(sum(n_tests), max(total_confirmed_cases)) AS t, max(total_confirmed_cases) AS p,
              sum(n_tests) AS raw FROM r GROUP BY ALL),
pw AS (SELECT county, date, sum(t) OVER w AS t7, sum(p) OVER w AS p7, avg(raw) OVER w AS a7 FROM pd
       WINDOW w AS (PARTITION BY county ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
       QUALIFY row_number() OVER (PARTITION BY county ORDER BY date DESC) = 1),
pos AS (SELECT county, date, coalesce(100.0 * p7 / nullif(t7, 0), 0) AS v FROM pw),
tst AS (SELECT county, date, a7 * 1000.0 / population AS v FROM pw JOIN pop USING (county)),
rows AS (
  SELECT county, '7-day Cumulative Incidence Rate' AS milestone, date, v AS value,
         CASE WHEN v <= 100 THEN 'Level Green: Little to No Threat' WHEN v <= 250 THEN 'Level Blue: Caution'
              WHEN v <= 500 THEN 'Level Yellow: Concern' ELSE 'Level Orange: High Risk' END AS status FROM inc
  UNION ALL
  SELECT county, '7-day Average Positivity (%)', date, v,
         CASE WHEN v <= 5 THEN 'Level Blue: Caution' WHEN v <= 7.5 THEN 'Level Yellow: Concern'
              WHEN v < 10 THEN 'Level Orange: High Risk' ELSE 'Level Red: Severe Risk' END FROM pos
  UNION ALL
  SELECT county, 'Testing Rate', date, v,
         CASE WHEN v > 0.75 THEN 'Excellent: Above Minimum Threshold' ELSE 'Concern: Below Minimum Threshold' END FROM tst)
SELECT county, milestone, date, value, printf('%.1f', round(value, 1)) AS metric, status
FROM rows QUALIFY count(*) OVER (PARTITION BY county) = 3
