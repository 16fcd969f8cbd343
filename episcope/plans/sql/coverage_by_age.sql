WITH {kept_doses},
grp AS (SELECT DISTINCT county, category AS age_group, population FROM census_population WHERE dimension = 'age_group'),
g AS (
  SELECT county, CASE WHEN age_at_1stvaccination >= 80 THEN '80+' WHEN age_at_1stvaccination >= 70 THEN '70-79'
    WHEN age_at_1stvaccination >= 60 THEN '60-69' WHEN age_at_1stvaccination >= 50 THEN '50-59'
    WHEN age_at_1stvaccination >= 40 THEN '40-49' WHEN age_at_1stvaccination >= 30 THEN '30-39'
    WHEN age_at_1stvaccination >= 20 THEN '20-29' WHEN age_at_1stvaccination >= 16 THEN '16-19'
    WHEN age_at_1stvaccination >= 12 THEN '12-15' WHEN age_at_1stvaccination >= 0 THEN '0-11' END AS age_group,
    sum(p2 + m2 + j1) AS "full", sum((p1 - p2) + (m1 - m2)) AS partial
  FROM kd GROUP BY ALL),
x AS (SELECT county, age_group, coalesce("full", 0) AS "full", coalesce(partial, 0) AS partial,
             coalesce(100.0 * coalesce("full", 0) / nullif(population, 0), 0) AS fp,
             coalesce(100.0 * (coalesce("full", 0) + coalesce(partial, 0)) / nullif(population, 0), 0) AS ap
      FROM grp LEFT JOIN g USING (county, age_group))
SELECT county, age_group, "full"::BIGINT AS "full", partial::BIGINT AS partial,
       CASE WHEN fp = 0 THEN 0.0 ELSE round(fp, (2 - floor(log10(abs(fp))))::INT) END AS full_pct,
       CASE WHEN ap = 0 THEN 0.0 ELSE round(ap, (2 - floor(log10(abs(ap))))::INT) END AS atleast1_pct
FROM x
