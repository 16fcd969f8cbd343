WITH {kept_doses},
g AS (
  SELECT county, lower(trim(patient_first_name)) AS first_name, lower(trim(patient_last_name)) AS last_name,
         lower(trim(patient_dob)) AS dob,
         bool_or(vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND dosage_num = 1) AS f,
         bool_or(p2 + m2 + j1 > 0) AS done,
         min(vdate) FILTER (WHERE vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND dosage_num = 1) AS first_date
  FROM kd GROUP BY ALL)
SELECT county, first_name, last_name, dob, first_date FROM g WHERE f AND NOT done
