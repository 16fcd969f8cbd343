WITH {kept_cases},
ev AS (
  SELECT county, reporteddate AS d,
         (lower(trim(casestatus)) = 'confirmed')::INT AS c,
         (lower(trim(casestatus)) = 'probable')::INT AS p, 0 AS dd, 0 AS o
  FROM kept WHERE reporteddate IS NOT NULL
  UNION ALL
  SELECT county, deathdate, 0, 0, coalesce(outcome = 'Patient died', false)::INT, 0
  FROM kept WHERE deathdate IS NOT NULL
  UNION ALL
  SELECT k.county, try_strptime(o.first_case_date, '%m/%d/%Y')::DATE, 0, 0, 0, 1
  FROM outbreaks o JOIN cty k ON lower(trim(o.county)) = lower(trim(k.county))
  WHERE regexp_full_match(o.first_case_date, '\d{1,2}/\d{1,2}/\d{4}')
    AND try_strptime(o.first_case_date, '%m/%d/%Y') IS NOT NULL),
daily AS (SELECT county, d, sum(c) c, sum(p) p, sum(dd) dd, sum(o) o FROM ev GROUP BY ALL),
spine AS (
  SELECT county, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
  FROM daily GROUP BY county)
SELECT s.county, s.d AS date, coalesce(c, 0)::BIGINT AS confirmed_cases,
       coalesce(p, 0)::BIGINT AS probable_cases, coalesce(dd, 0)::BIGINT AS deaths,
       coalesce(o, 0)::BIGINT AS new_outbreaks
FROM spine s LEFT JOIN daily USING (county, d)
