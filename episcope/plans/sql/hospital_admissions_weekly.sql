WITH {facility_days},
w AS (
  SELECT facility_id, date_trunc('week', day)::DATE AS week,
    greatest(0, coalesce(covid_pac - last_value(covid_pac IGNORE NULLS) OVER b, 0)) AS a,
    greatest(0, coalesce(icu - last_value(icu IGNORE NULLS) OVER b, 0)) AS i
  FROM fd WHERE facility_id IS NOT NULL
  WINDOW b AS (PARTITION BY facility_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT facility_id, week, sum(a)::BIGINT AS admissions, sum(i)::BIGINT AS icu_admissions FROM w GROUP BY ALL
UNION ALL
SELECT NULL, week, sum(a)::BIGINT, sum(i)::BIGINT FROM w GROUP BY week
