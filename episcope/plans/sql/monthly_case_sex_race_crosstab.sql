WITH {kept_cases},
r AS (SELECT *, coalesce(single_race_ethnicity_with_ciis, 'Unknown') AS race FROM kept WHERE reporteddate IS NOT NULL)
SELECT county, date_trunc('month', reporteddate)::DATE AS month,
  count(*) FILTER (WHERE gender = 'Male') AS male, count(*) FILTER (WHERE gender = 'Female') AS female,
  count(*) FILTER (WHERE race = 'White - Non Hispanic') AS white,
  count(*) FILTER (WHERE race = 'Hispanic, All Races') AS hispanic_latinx,
  count(*) FILTER (WHERE race NOT IN ('White - Non Hispanic', 'Hispanic, All Races', 'Unknown')) AS race_other,
  count(*) FILTER (WHERE race = 'Unknown') AS race_unknown, count(*) AS total
FROM r GROUP BY ALL
