WITH {kept_cases},
v AS (
  SELECT lower(trim(patient_first_name)) AS f, lower(trim(patient_last_name)) AS l,
    CASE WHEN regexp_full_match(patient_dob, '\d{4}-\d{2}-\d{2}') THEN try_strptime(patient_dob, '%Y-%m-%d')
       WHEN regexp_full_match(patient_dob, '\d{2}/\d{2}/\d{4}') THEN try_strptime(patient_dob, '%m/%d/%Y') END::DATE AS b,
    CASE WHEN (vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND dosage_num = 2
               OR vaccination_code = 'COVID-19 Vector-NR (JSN)' AND dosage_num = 1)
              AND regexp_full_match(vaccination_date, '\d{2}/\d{2}/\d{4}')
         THEN try_strptime(vaccination_date, '%m/%d/%Y')::DATE END AS done
  FROM (SELECT DISTINCT * FROM immunizations)),
vp AS (SELECT f, l, b, count(*) AS doses, min(done) AS done FROM v GROUP BY ALL),
c AS (
  SELECT county, reporteddate, lower(trim(first_name)) AS f, lower(trim(last_name)) AS l,
    CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d')
       WHEN regexp_full_match(date_of_birth, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date_of_birth, '%m/%d/%Y') END::DATE AS b
  FROM kept WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL)
SELECT county, date_trunc('month', reporteddate)::DATE AS month, count(*) AS cases,
  count(*) FILTER (WHERE reporteddate - done >= 14) AS breakthrough,
  100.0 * count(*) FILTER (WHERE reporteddate - done >= 14) / count(*) AS pct_breakthrough
FROM c LEFT JOIN vp ON c.f = vp.f AND c.l = vp.l AND c.b = vp.b AND c.f <> '' AND c.l <> ''
GROUP BY ALL
