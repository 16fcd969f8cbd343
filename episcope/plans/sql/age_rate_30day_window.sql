WITH {kept_cases},
dated AS (SELECT * FROM kept WHERE reporteddate IS NOT NULL),
spine AS (
  SELECT county, unnest(generate_series(min(reporteddate), max(reporteddate), INTERVAL 1 DAY))::DATE AS d
  FROM dated GROUP BY county),
grp AS (SELECT DISTINCT county, category AS age_group, population FROM census_population WHERE dimension = 'age_decade'),
cnt AS (
  SELECT county, CASE WHEN age_at_reported >= 80 THEN '80+'
              WHEN age_at_reported >= 0 THEN (age_at_reported // 10 * 10)::VARCHAR || '-' || (age_at_reported // 10 * 10 + 9)::VARCHAR
         END AS age_group, reporteddate AS d, count(*) AS n
  FROM dated GROUP BY ALL),
dense AS (
  SELECT s.county, g.age_group, s.d, coalesce(n, 0) AS n, g.population
  FROM spine s JOIN grp g USING (county) LEFT JOIN cnt c ON c.county = s.county AND c.age_group = g.age_group AND c.d = s.d),
r AS (
  SELECT county, age_group, d,
         sum(n) OVER (PARTITION BY county, age_group ORDER BY d ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS c7,
         population,
         row_number() OVER (PARTITION BY county, age_group ORDER BY d DESC) AS rn
  FROM dense)
SELECT county, age_group, d AS date, c7::BIGINT AS cases_7d, c7 * 100000.0 / population AS rate
FROM r WHERE rn > 7 AND rn <= 44
