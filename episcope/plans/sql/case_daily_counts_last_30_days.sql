WITH {kept_cases},
ev AS (
  SELECT county, reporteddate AS d,
         (lower(trim(casestatus)) = 'confirmed')::INT AS c,
         (lower(trim(casestatus)) = 'probable')::INT AS p, 0 AS dd
  FROM kept WHERE reporteddate IS NOT NULL
  UNION ALL
  SELECT county, deathdate, 0, 0, 1 FROM kept
  WHERE deathdate IS NOT NULL AND outcome = 'Patient died'),
daily AS (SELECT county, d, sum(c) c, sum(p) p, sum(dd) dd FROM ev GROUP BY ALL),
spine AS (
  SELECT county, unnest(generate_series(min(reporteddate), max(reporteddate), INTERVAL 1 DAY))::DATE AS d
  FROM kept WHERE reporteddate IS NOT NULL GROUP BY county),
dense AS (
  SELECT s.county, s.d, coalesce(c, 0) c, coalesce(p, 0) p, coalesce(dd, 0) dd,
         row_number() OVER (PARTITION BY s.county ORDER BY s.d DESC) AS rn
  FROM spine s LEFT JOIN daily USING (county, d))
SELECT county, d AS date, c::BIGINT AS confirmed_cases, p::BIGINT AS probable_cases,
       dd::BIGINT AS deaths
FROM dense WHERE rn <= 30
