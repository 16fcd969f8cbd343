WITH {kept_doses},
l AS (SELECT county, sum(p2 + m2 + j1) AS "full", sum((p1 - p2) + (m1 - m2)) AS partial FROM kd GROUP BY county),
long AS (
  SELECT county, 'Fully Vaccinated' AS level, "full" AS persons FROM l
  UNION ALL SELECT county, 'Partially Vaccinated', partial FROM l
  UNION ALL SELECT county, 'At least 1 dose', "full" + partial FROM l),
p AS (SELECT long.*, 100.0 * persons / eligible AS x FROM long LEFT JOIN elig USING (county)),
r AS (SELECT *, CASE WHEN x = 0 THEN 0.0 ELSE round(x, (2 - floor(log10(abs(x))))::INT) END AS percentage FROM p)
SELECT county, level, persons::BIGINT AS persons, percentage,
       persons::VARCHAR || ' (' || rtrim(rtrim(printf('%.10f', percentage), '0'), '.') || '%)' AS display
FROM r
