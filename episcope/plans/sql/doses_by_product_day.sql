WITH {kept_doses}
SELECT county, vdate AS date, vaccination_code, dosage_num::INT AS dosage_num, count(*)::BIGINT AS doses
FROM kd WHERE vdate IS NOT NULL
  AND vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)', 'COVID-19 Vector-NR (JSN)')
GROUP BY ALL
