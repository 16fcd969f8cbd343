WITH d AS (
  SELECT i.*, try_strptime(vaccination_date, '%m/%d/%Y')::DATE AS vdate
  FROM (SELECT DISTINCT * FROM immunizations) i
  WHERE regexp_full_match(vaccination_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(vaccination_date, '%m/%d/%Y') IS NOT NULL),
c AS (SELECT clinic_id, min(clinic_desc) AS clinic_desc FROM d GROUP BY clinic_id),
daily AS (
  SELECT clinic_id, vdate AS date, count(*) AS doses,
         count(*) FILTER (WHERE (vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND dosage_num = 2)
                             OR (vaccination_code = 'COVID-19 Vector-NR (JSN)' AND dosage_num = 1)) AS "full",
         count(*) FILTER (WHERE vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND dosage_num = 1) AS first_doses,
         row_number() OVER (PARTITION BY clinic_id ORDER BY vdate DESC) AS rn
  FROM d GROUP BY clinic_id, vdate)
SELECT clinic_id, c.clinic_desc, date, doses::BIGINT AS doses, "full"::BIGINT AS "full", first_doses::BIGINT AS first_doses
FROM daily JOIN c USING (clinic_id) WHERE rn <= 7
