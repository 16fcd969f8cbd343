WITH cty AS (SELECT DISTINCT county FROM census_population)
SELECT i.patient_id,
  CASE WHEN regexp_full_match(i.vaccination_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(i.vaccination_date, '%m/%d/%Y')::DATE END AS vaccination_date,
  CASE WHEN regexp_full_match(i.patient_dob, '\d{2}/\d{2}/\d{4}') THEN try_strptime(i.patient_dob, '%m/%d/%Y')::DATE END AS patient_dob,
  i.clinic_id, i.dosage_num, i.vaccination_code, k.county, nullif(regexp_extract(i.zip_code, '(\d{5})', 1), '') AS zip,
  i.age_at_1stvaccination, i.race_ethnicity, i.gender_code,
  coalesce((i.vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND i.dosage_num = 2)
           OR (i.vaccination_code = 'COVID-19 Vector-NR (JSN)' AND i.dosage_num = 1), false) AS completes
FROM (SELECT DISTINCT * FROM immunizations) i
LEFT JOIN cty k ON regexp_replace(lower(trim(i.patient_county)), ' county$', '') = lower(trim(k.county))
