WITH {kept_doses},
f AS (SELECT county, sum(p2 + m2 + j1) + 0 AS "full" FROM kd GROUP BY county),
x AS (SELECT c.county, coalesce(f."full", 0) AS "full", 100.0 * coalesce(f."full", 0) / e.eligible AS x
      FROM cty c LEFT JOIN f USING (county) LEFT JOIN elig e USING (county)),
r AS (SELECT *, CASE WHEN x = 0 THEN 0.0 ELSE round(x, (2 - floor(log10(abs(x))))::INT) END AS full_pct FROM x)
SELECT county, "full"::BIGINT AS "full", full_pct,
       CASE WHEN full_pct < 60 THEN 'Level Yellow: Concern' WHEN full_pct < 70 THEN 'Level Blue: Caution'
            WHEN full_pct >= 70 THEN 'Level Green: Little to No Threat' END AS status
FROM r
