WITH {kept_doses},
d AS (SELECT county, vdate AS date, sum(p2 + m2 + j1) AS f, sum((p1 - p2) + (m1 - m2)) AS p
      FROM kd WHERE vdate IS NOT NULL GROUP BY ALL),
c AS (SELECT county, date, sum(f) OVER w AS full_cum, sum(p) OVER w AS partial_cum FROM d
      WINDOW w AS (PARTITION BY county ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT county, date, full_cum::BIGINT AS full_cum, partial_cum::BIGINT AS partial_cum,
       100.0 * full_cum / eligible AS full_pct, 100.0 * partial_cum / eligible AS partial_pct
FROM c LEFT JOIN elig USING (county)
