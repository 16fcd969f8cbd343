WITH {kept_doses},
grp AS (SELECT DISTINCT county, category AS race, population FROM census_population WHERE dimension = 'race_ethnicity'),
g AS (SELECT county, race_ethnicity AS race, sum(p1) p1, sum(p2) p2, sum(m1) m1, sum(m2) m2, sum(j1) j1 FROM kd GROUP BY ALL),
x AS (SELECT county, race, population, coalesce(p1, 0) p1, coalesce(p2, 0) p2, coalesce(m1, 0) m1,
             coalesce(m2, 0) m2, coalesce(j1, 0) j1 FROM grp LEFT JOIN g USING (county, race)),
y AS (SELECT *, p2 + m2 + j1 AS "full", (p1 - p2) + (m1 - m2) AS partial FROM x),
z AS (SELECT *, 100.0 * partial / population AS pp, 100.0 * "full" / population AS fp,
             100.0 * partial / population + 100.0 * "full" / population AS ap,
             coalesce(100.0 * "full" / nullif(sum("full") OVER (PARTITION BY county), 0), 0) AS sf,
             coalesce(100.0 * partial / nullif(sum(partial) OVER (PARTITION BY county), 0), 0) AS sp,
             100.0 * population / sum(population) OVER (PARTITION BY county) AS cs FROM y)
SELECT county, race, p1::BIGINT AS p1, p2::BIGINT AS p2, m1::BIGINT AS m1, m2::BIGINT AS m2, j1::BIGINT AS j1,
  CASE WHEN pp = 0 THEN 0.0 ELSE round(pp, (2 - floor(log10(abs(pp))))::INT) END AS partial_pct,
  CASE WHEN fp = 0 THEN 0.0 ELSE round(fp, (2 - floor(log10(abs(fp))))::INT) END AS full_pct,
  CASE WHEN ap = 0 THEN 0.0 ELSE round(ap, (2 - floor(log10(abs(ap))))::INT) END AS atleast1_pct,
  CASE WHEN sf = 0 THEN 0.0 ELSE round(sf, (2 - floor(log10(abs(sf))))::INT) END AS share_full,
  CASE WHEN sp = 0 THEN 0.0 ELSE round(sp, (2 - floor(log10(abs(sp))))::INT) END AS share_partial,
  CASE WHEN cs = 0 THEN 0.0 ELSE round(cs, (2 - floor(log10(abs(cs))))::INT) END AS census_share
FROM z
