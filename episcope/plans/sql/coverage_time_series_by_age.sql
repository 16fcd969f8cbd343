WITH {kept_doses},
k AS (SELECT * FROM kd WHERE vdate IS NOT NULL AND age_at_1stvaccination >= 0),
spine AS (SELECT county, unnest(generate_series(min(vdate), max(vdate), INTERVAL 1 DAY))::DATE AS date FROM k GROUP BY county),
grp AS (SELECT DISTINCT county, category AS age_group, population FROM census_population WHERE dimension = 'age_group'),
g AS (
  SELECT county, CASE WHEN age_at_1stvaccination >= 80 THEN '80+' WHEN age_at_1stvaccination >= 70 THEN '70-79'
    WHEN age_at_1stvaccination >= 60 THEN '60-69' WHEN age_at_1stvaccination >= 50 THEN '50-59'
    WHEN age_at_1stvaccination >= 40 THEN '40-49' WHEN age_at_1stvaccination >= 30 THEN '30-39'
    WHEN age_at_1stvaccination >= 20 THEN '20-29' WHEN age_at_1stvaccination >= 16 THEN '16-19'
    WHEN age_at_1stvaccination >= 12 THEN '12-15' WHEN age_at_1stvaccination >= 0 THEN '0-11' END AS age_group,
    vdate AS date, sum(p2 + m2 + j1) AS f, sum(p1 + m1 + j1) AS a
  FROM k GROUP BY ALL),
dense AS (SELECT s.county, grp.age_group, s.date, grp.population, coalesce(f, 0) AS f, coalesce(a, 0) AS a
          FROM spine s JOIN grp USING (county) LEFT JOIN g ON g.county = s.county AND g.age_group = grp.age_group AND g.date = s.date),
c AS (SELECT *, sum(f) OVER w AS fc, sum(a) OVER w AS ac FROM dense
      WINDOW w AS (PARTITION BY county, age_group ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT county, age_group, date, fc::BIGINT AS full_cum, ac::BIGINT AS first_cum,
       100.0 * fc / population AS full_pct, 100.0 * ac / population AS atleast1_pct
FROM c
