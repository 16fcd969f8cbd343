WITH v AS (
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
  SELECT lower(trim(first_name)) AS f, lower(trim(last_name)) AS l, CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d')
       WHEN regexp_full_match(date_of_birth, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date_of_birth, '%m/%d/%Y') END::DATE AS b,
    count(DISTINCT profileid) AS cases, min(reporteddate) AS first_case
  FROM case_reports GROUP BY ALL),
t AS (
  SELECT lower(trim(first_name)) AS f, lower(trim(last_name)) AS l, CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d')
       WHEN regexp_full_match(date_of_birth, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date_of_birth, '%m/%d/%Y') END::DATE AS b,
    count(DISTINCT specimen_id) AS tests,
    count(DISTINCT specimen_id) FILTER (WHERE lower(trim(result)) = 'positive') AS positives
  FROM lab_tests GROUP BY ALL),
p AS (SELECT f, l, b FROM c UNION SELECT f, l, b FROM t UNION SELECT f, l, b FROM vp)
SELECT f AS first_name, l AS last_name, b AS date_of_birth, coalesce(cases, 0) AS cases, coalesce(tests, 0) AS tests,
  coalesce(positives, 0) AS positive_tests, coalesce(doses, 0) AS doses, first_case AS first_case_date,
  done AS fully_vaccinated_on
FROM p LEFT JOIN c USING (f, l, b) LEFT JOIN t USING (f, l, b) LEFT JOIN vp USING (f, l, b)
WHERE f <> '' AND l <> '' AND b IS NOT NULL
