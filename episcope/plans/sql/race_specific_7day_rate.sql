WITH {kept_cases},
dated AS (SELECT * FROM kept WHERE reporteddate IS NOT NULL),
spine AS (
  SELECT county, unnest(generate_series(min(reporteddate), max(reporteddate), INTERVAL 1 DAY))::DATE AS d
  FROM dated GROUP BY county),
grp AS (SELECT DISTINCT county, category AS race_group, population FROM census_population WHERE dimension = 'race_ethnicity'),
cnt AS (
  SELECT county, single_race_ethnicity_with_ciis AS race_group, reporteddate AS d, count(*) AS n
  FROM dated GROUP BY ALL),
dense AS (
  SELECT s.county, g.race_group, s.d, coalesce(n, 0) AS n, g.population
  FROM spine s JOIN grp g USING (county) LEFT JOIN cnt c ON c.county = s.county AND c.race_group = g.race_group AND c.d = s.d)
SELECT county, race_group, d AS date,
       sum(n) OVER (PARTITION BY county, race_group ORDER BY d ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)::BIGINT AS cases_7d,
       sum(n) OVER (PARTITION BY county, race_group ORDER BY d ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) * 100000.0 / population AS rate
FROM dense
