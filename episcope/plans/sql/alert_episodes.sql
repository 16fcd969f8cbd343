WITH {kept_cases},
daily AS (
  SELECT county, reporteddate AS d, count(*) AS n FROM kept
  WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL
  GROUP BY ALL),
spine AS (
  SELECT county, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
  FROM daily GROUP BY county),
dense AS (
  SELECT s.county, s.d, coalesce(n, 0) AS n,
         sum(coalesce(n, 0)) OVER (PARTITION BY s.county ORDER BY s.d
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
         max(s.d) OVER (PARTITION BY s.county) AS last_d
  FROM spine s LEFT JOIN daily USING (county, d)),
pop AS (SELECT DISTINCT county, population FROM census_population
        WHERE dimension = 'total' AND category = 'All'),
r AS (SELECT county, d, c7 * 100000.0 / population AS rate FROM dense JOIN pop USING (county) WHERE d < last_d),
l AS (SELECT *, CASE WHEN rate <= 100 THEN 'Level Green: Little to No Threat' WHEN rate <= 250 THEN 'Level Blue: Caution'
                     WHEN rate <= 500 THEN 'Level Yellow: Concern' ELSE 'Level Orange: High Risk' END AS level FROM r),
g AS (SELECT *, d - row_number() OVER (PARTITION BY county, level ORDER BY d)::INT AS run FROM l)
SELECT county, min(d) AS first_day, max(d) AS last_day, count(*) AS days, level, max(rate) AS peak_rate,
       min(d) FILTER (rate = top) AS peak_day
FROM (SELECT *, max(rate) OVER (PARTITION BY county, level, run) AS top FROM g) GROUP BY county, level, run
