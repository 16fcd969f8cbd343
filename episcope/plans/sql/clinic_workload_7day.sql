WITH d AS (
  SELECT clinic_id, try_strptime(vaccination_date, '%m/%d/%Y')::DATE AS date, count(*) AS doses
  FROM (SELECT DISTINCT * FROM immunizations)
  WHERE regexp_full_match(vaccination_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(vaccination_date, '%m/%d/%Y') IS NOT NULL
  GROUP BY ALL),
w AS (SELECT a.clinic_id, a.date, a.doses, sum(b.doses)::BIGINT AS doses_7d, count(*) AS open_days_7d
      FROM d a JOIN d b ON a.clinic_id = b.clinic_id AND b.date BETWEEN a.date - 6 AND a.date GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY doses_7d DESC, date) = 1 AS busiest FROM w
