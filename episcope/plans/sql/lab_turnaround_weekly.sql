-- Days from collection to arrival per county, source class and arrival week:
-- lab messages in census counties, one per specimen (smallest row, nulls
-- last), source class from the submitter table or 'unlisted', specimens with
-- a collection date; quantiles at 0-based position floor((n - 1) q); slow
-- means more than 7 days.
WITH cty AS (SELECT DISTINCT county FROM census_population),
m AS (SELECT t.* EXCLUDE (county), t.county AS county_raw, k.county FROM lab_tests t
      JOIN cty k ON lower(trim(t.county)) = lower(trim(k.county))),
one AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY specimen_id
    ORDER BY first_name NULLS LAST, last_name NULLS LAST, date_of_birth NULLS LAST, dateadded NULLS LAST,
             resultdate NULLS LAST, collectiondate NULLS LAST, county_raw NULLS LAST, test_type NULLS LAST,
             result NULLS LAST, submitter NULLS LAST, sender NULLS LAST) AS rn FROM m) WHERE rn = 1),
d AS (SELECT one.county, coalesce(s.source_class, 'unlisted') AS source_class,
             date_trunc('week', one.dateadded)::DATE AS week,
             (one.dateadded - one.collectiondate) AS days
      FROM one LEFT JOIN submitter_sources s ON lower(trim(s.submitter)) = lower(trim(one.submitter))
      WHERE one.collectiondate IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY county, source_class, week ORDER BY days) - 1 AS pos,
                  count(*) OVER (PARTITION BY county, source_class, week) AS n
           FROM d)
SELECT county, source_class, week, count(*)::BIGINT AS tests,
       min(days) FILTER (WHERE pos = (n - 1) // 2)::INT AS median_days,
       min(days) FILTER (WHERE pos = ((n - 1) * 9) // 10)::INT AS p90_days,
       max(days)::INT AS max_days,
       count(*) FILTER (WHERE days > 7)::BIGINT AS slow_tests,
       100.0 * count(*) FILTER (WHERE days > 7) / count(*) AS slow_pct
FROM ranked GROUP BY county, source_class, week
