WITH {kept_doses},
g AS (
  SELECT county, vdate, p2 + m2 + j1 AS done, CASE race_ethnicity WHEN 'Hispanic, All Races' THEN 'h'
         WHEN 'White - Non Hispanic' THEN 'w' WHEN 'Unknown' THEN NULL ELSE 'o' END AS r
  FROM kd WHERE vdate IS NOT NULL AND race_ethnicity IS NOT NULL),
pop AS (
  SELECT county, sum(population) FILTER (WHERE category = 'Hispanic, All Races') AS h,
    sum(population) FILTER (WHERE category = 'White - Non Hispanic') AS w,
    sum(population) FILTER (WHERE category NOT IN ('Hispanic, All Races', 'White - Non Hispanic', 'Unknown')) AS o
  FROM (SELECT DISTINCT county, dimension, category, population FROM census_population)
  WHERE dimension = 'race_ethnicity' GROUP BY county),
d AS (
  SELECT county, vdate, sum(coalesce(sum(done) FILTER (WHERE r = 'h'), 0)) OVER k AS h,
    sum(coalesce(sum(done) FILTER (WHERE r = 'o'), 0)) OVER k AS o,
    sum(coalesce(sum(done) FILTER (WHERE r = 'w'), 0)) OVER k AS w
  FROM g WHERE r IS NOT NULL GROUP BY county, vdate WINDOW k AS (PARTITION BY county ORDER BY vdate)),
x AS (
  SELECT county, vdate, coalesce(100.0 * d.h / nullif(pop.h, 0), 0) AS h, coalesce(100.0 * d.o / nullif(pop.o, 0), 0) AS o,
    coalesce(100.0 * d.w / nullif(pop.w, 0), 0) AS w
  FROM d LEFT JOIN pop USING (county))
SELECT county, vdate AS date,
  CASE WHEN h = 0 THEN 0.0 ELSE round(h, (2 - floor(log10(h)))::INT) END AS hispanic,
  CASE WHEN o = 0 THEN 0.0 ELSE round(o, (2 - floor(log10(o)))::INT) END AS other,
  CASE WHEN w = 0 THEN 0.0 ELSE round(w, (2 - floor(log10(w)))::INT) END AS white
FROM x
