WITH d AS (
  SELECT i.*, CASE WHEN regexp_full_match(vaccination_date, '\d{2}/\d{2}/\d{4}')
                   THEN try_strptime(vaccination_date, '%m/%d/%Y')::DATE END AS vdate
  FROM (SELECT DISTINCT * FROM immunizations) i)
SELECT patient_id, count(*)::BIGINT AS doses, max(dosage_num)::INT AS max_dose,
       min(vdate) AS first_date, max(vdate) AS last_date
FROM d GROUP BY patient_id HAVING bool_or(dosage_num >= 3)
