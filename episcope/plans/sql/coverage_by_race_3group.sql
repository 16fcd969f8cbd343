WITH {kept_doses},
grp AS (
  SELECT county, CASE WHEN category = 'Hispanic, All Races' THEN 'Hispanic' WHEN category = 'White - Non Hispanic' THEN 'White'
                      ELSE 'Other' END AS race_group, sum(population) AS population
  FROM (SELECT DISTINCT county, dimension, category, population FROM census_population)
  WHERE dimension = 'race_ethnicity' AND category IS NOT NULL AND category <> 'Unknown' GROUP BY ALL),
g AS (
  SELECT county, CASE WHEN race_ethnicity = 'Hispanic, All Races' THEN 'Hispanic' WHEN race_ethnicity = 'White - Non Hispanic' THEN 'White'
                      ELSE 'Other' END AS race_group,
         sum(p2 + m2 + j1) AS "full", sum((p1 - p2) + (m1 - m2)) AS partial
  FROM kd WHERE race_ethnicity IS NOT NULL AND race_ethnicity <> 'Unknown' GROUP BY ALL),
x AS (SELECT county, race_group, coalesce("full", 0) AS "full", coalesce(partial, 0) AS partial,
             100.0 * coalesce("full", 0) / population AS fp,
             100.0 * (coalesce("full", 0) + coalesce(partial, 0)) / population AS ap
      FROM grp LEFT JOIN g USING (county, race_group))
SELECT county, race_group, "full"::BIGINT AS "full", partial::BIGINT AS partial,
       CASE WHEN fp = 0 THEN 0.0 ELSE round(fp, (2 - floor(log10(abs(fp))))::INT) END AS full_pct,
       CASE WHEN ap = 0 THEN 0.0 ELSE round(ap, (2 - floor(log10(abs(ap))))::INT) END AS atleast1_pct
FROM x
