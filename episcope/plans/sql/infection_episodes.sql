WITH RECURSIVE d AS (
  SELECT DISTINCT profileid, reporteddate AS day FROM case_reports
  WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL),
e AS (
  SELECT profileid, 1 AS episode, min(day) AS first_day FROM d GROUP BY profileid
  UNION ALL
  SELECT e.profileid, e.episode + 1, (SELECT min(day) FROM d WHERE d.profileid = e.profileid AND day >= e.first_day + 90)
  FROM e WHERE EXISTS (SELECT 1 FROM d WHERE d.profileid = e.profileid AND day >= e.first_day + 90)),
b AS (SELECT *, lead(first_day) OVER (PARTITION BY profileid ORDER BY episode) AS next_day,
             lag(first_day) OVER (PARTITION BY profileid ORDER BY episode) AS previous FROM e)
SELECT profileid, episode, first_day, max(day) AS last_day, count(*) AS report_days,
       any_value(first_day - previous) AS days_since_previous
FROM b JOIN d USING (profileid) WHERE day >= first_day AND (next_day IS NULL OR day < next_day)
GROUP BY profileid, episode, first_day
