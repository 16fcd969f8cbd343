WITH {kept_doses},
grp AS (SELECT DISTINCT county, category AS race, population FROM census_population WHERE dimension = 'race_ethnicity'),
d AS (SELECT county, race_ethnicity AS race, vdate AS date, sum(p2 + m2 + j1) AS f, sum((p1 - p2) + (m1 - m2)) AS p
      FROM kd WHERE vdate IS NOT NULL GROUP BY ALL),
c AS (SELECT d.county, d.race, d.date, grp.population, sum(f) OVER w AS fc, sum(p) OVER w AS pc
      FROM d JOIN grp USING (county, race)
      WINDOW w AS (PARTITION BY d.county, d.race ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
x AS (SELECT *, 100.0 * fc / population AS fp, 100.0 * pc / population AS pp FROM c)
SELECT county, race, date, fc::BIGINT AS full_cum, pc::BIGINT AS partial_cum,
       CASE WHEN fp = 0 THEN 0.0 ELSE round(fp, (2 - floor(log10(abs(fp))))::INT) END AS full_pct,
       CASE WHEN pp = 0 THEN 0.0 ELSE round(pp, (2 - floor(log10(abs(pp))))::INT) END AS partial_pct
FROM x
