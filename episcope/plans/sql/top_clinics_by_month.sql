WITH d AS (
  SELECT i.*, try_strptime(vaccination_date, '%m/%d/%Y')::DATE AS vdate
  FROM (SELECT DISTINCT * FROM immunizations) i
  WHERE regexp_full_match(vaccination_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(vaccination_date, '%m/%d/%Y') IS NOT NULL),
m AS (SELECT date_trunc('month', vdate)::DATE AS month, clinic_id, count(*) AS doses FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY doses DESC, clinic_id) AS rank,
             100.0 * doses / sum(doses) OVER (PARTITION BY month) AS share_pct FROM m)
SELECT month, rank::INT AS rank, clinic_id, doses::BIGINT AS doses, share_pct FROM r WHERE rank <= 10
