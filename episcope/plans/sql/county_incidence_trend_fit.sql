WITH {kept_cases},
daily AS (
  SELECT county, reporteddate AS d, count(*) AS n FROM kept
  WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL
  GROUP BY ALL),
spine AS (
  SELECT county, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
  FROM daily GROUP BY county),
dense AS (
  SELECT s.county, s.d,
         sum(coalesce(n, 0)) OVER (PARTITION BY s.county ORDER BY s.d
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
         max(s.d) OVER (PARTITION BY s.county) AS last_d
  FROM spine s LEFT JOIN daily USING (county, d)),
pop AS (SELECT DISTINCT county, population FROM census_population
        WHERE dimension = 'total' AND category = 'All'),
rate AS (SELECT county, d, c7 * 100000.0 / population AS rate,
                row_number() OVER (PARTITION BY county ORDER BY d DESC) AS rn
         FROM dense JOIN pop USING (county) WHERE d < last_d),
last28 AS (SELECT county, rate AS y, (d - min(d) OVER (PARTITION BY county))::DOUBLE AS x FROM rate WHERE rn <= 28)
SELECT county, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN regr_syy(y, x) > 0 THEN 1 - (regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x)) / regr_syy(y, x) END AS r2
FROM last28 GROUP BY county HAVING count(*) = 28
