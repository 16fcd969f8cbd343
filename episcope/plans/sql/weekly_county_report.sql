WITH {kept_cases},
parts AS (
  SELECT county, date_trunc('week', reporteddate)::DATE AS week, 1 AS cases, 0 AS deaths, 0 AS t, 0 AS p, 0 AS doses
  FROM kept WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL
  UNION ALL
  SELECT county, date_trunc('week', deathdate)::DATE, 0, 1, 0, 0, 0
  FROM kept WHERE outcome = 'Patient died' AND deathdate IS NOT NULL
  UNION ALL
  SELECT k.county, date_trunc('week', r.dateadded)::DATE, 0, 0, r.n_tests, coalesce(r.n_positive, 0), 0
  FROM lab_rollup r JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county)) WHERE r.test_type = 'PCR'
  UNION ALL
  SELECT k.county, date_trunc('week', strptime(i.vaccination_date, '%m/%d/%Y'))::DATE, 0, 0, 0, 0, 1
  FROM (SELECT DISTINCT * FROM immunizations) i
  JOIN cty k ON regexp_replace(lower(trim(i.patient_county)), ' county$', '') = lower(trim(k.county))
  WHERE regexp_full_match(i.vaccination_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(i.vaccination_date, '%m/%d/%Y') IS NOT NULL),
w AS (SELECT county, week, sum(cases) cases, sum(deaths) deaths, sum(t) t, sum(p) p, sum(doses) doses FROM parts GROUP BY ALL),
pop AS (SELECT DISTINCT county, population FROM census_population WHERE dimension = 'total' AND category = 'All')
SELECT county, week, cases::BIGINT AS cases, deaths::BIGINT AS deaths, t::BIGINT AS pcr_tests, p::BIGINT AS pcr_positive,
       100.0 * p / nullif(t, 0) AS positivity, doses::BIGINT AS doses, 100000.0 * cases / population AS incidence
FROM w LEFT JOIN pop USING (county)
WHERE cases <> 0 OR deaths <> 0 OR t <> 0 OR p <> 0 OR doses <> 0
