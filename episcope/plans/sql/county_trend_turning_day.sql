WITH {kept_cases},
n AS (SELECT county, reporteddate AS d, count(*) AS n FROM kept
      WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL GROUP BY ALL),
s AS (SELECT county, unnest(generate_series(min(d), max(d) - 1, INTERVAL 1 DAY))::DATE AS d FROM n GROUP BY county),
y AS (SELECT county, d, coalesce(n, 0) AS y, d - DATE '2020-01-01' AS x FROM s LEFT JOIN n USING (county, d)),
f AS (SELECT a.county, a.d, b.d < a.d AS early, count(*) AS n, regr_slope(b.y, b.x) AS slope,
             regr_syy(b.y, b.x) - coalesce(regr_sxy(b.y, b.x) ^ 2 / nullif(regr_sxx(b.y, b.x), 0), 0) AS error
      FROM y a JOIN y b USING (county) GROUP BY ALL),
t AS (SELECT county, d, max(slope) FILTER (early) AS slope_before, max(slope) FILTER (NOT early) AS slope_after,
             sum(error) AS error FROM f GROUP BY ALL HAVING count(*) = 2 AND min(n) >= 7),
q AS (SELECT county, sum(y * y) AS squares FROM y GROUP BY county)
SELECT county, d AS turning_day, slope_before, slope_after
FROM (SELECT *, min(error) OVER (PARTITION BY county) AS least FROM t JOIN q USING (county))
WHERE error <= least + squares * 1e-9 QUALIFY row_number() OVER (PARTITION BY county ORDER BY d) = 1
