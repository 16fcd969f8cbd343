WITH {kept_cases},
r AS (
  SELECT county, date_trunc('month', reporteddate)::DATE AS month,
         CASE WHEN age_at_reported IS NULL THEN 'unknown'
              WHEN age_at_reported >= 80 THEN '80+'
              WHEN age_at_reported >= 0 THEN (age_at_reported // 10 * 10)::VARCHAR || '-' || (age_at_reported // 10 * 10 + 9)::VARCHAR
         END AS g
  FROM kept WHERE reporteddate IS NOT NULL)
SELECT county, month,
  count(*) FILTER (WHERE g = '0-9')::BIGINT AS age_0_9,
  count(*) FILTER (WHERE g = '10-19')::BIGINT AS age_10_19,
  count(*) FILTER (WHERE g = '20-29')::BIGINT AS age_20_29,
  count(*) FILTER (WHERE g = '30-39')::BIGINT AS age_30_39,
  count(*) FILTER (WHERE g = '40-49')::BIGINT AS age_40_49,
  count(*) FILTER (WHERE g = '50-59')::BIGINT AS age_50_59,
  count(*) FILTER (WHERE g = '60-69')::BIGINT AS age_60_69,
  count(*) FILTER (WHERE g = '70-79')::BIGINT AS age_70_79,
  count(*) FILTER (WHERE g = '80+')::BIGINT AS age_80_plus,
  count(*) FILTER (WHERE g = 'unknown')::BIGINT AS age_unknown,
  count(*) FILTER (WHERE g IS NOT NULL)::BIGINT AS total
FROM r GROUP BY ALL
