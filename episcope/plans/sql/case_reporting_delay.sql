-- Days from report date to export per county and report week, over distinct
-- report rows in census counties; quantiles at 0-based position
-- floor((n - 1) q) of the sorted delays; late means more than 14 days.
WITH cty AS (SELECT DISTINCT county FROM census_population),
r AS (SELECT DISTINCT * FROM case_reports),
m AS (SELECT k.county, date_trunc('week', r.reporteddate)::DATE AS week,
             (r.exported_at::DATE - r.reporteddate) AS delay
      FROM r JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county))
      WHERE r.reporteddate IS NOT NULL AND r.exported_at IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY county, week ORDER BY delay) - 1 AS pos,
                  count(*) OVER (PARTITION BY county, week) AS n
           FROM m)
SELECT county, week, count(*)::BIGINT AS reports,
       min(delay) FILTER (WHERE pos = (n - 1) // 2)::INT AS median_delay,
       min(delay) FILTER (WHERE pos = ((n - 1) * 9) // 10)::INT AS p90_delay,
       max(delay)::INT AS max_delay,
       count(*) FILTER (WHERE delay > 14)::BIGINT AS late_reports,
       100.0 * count(*) FILTER (WHERE delay > 14) / count(*) AS late_pct
FROM ranked GROUP BY county, week
