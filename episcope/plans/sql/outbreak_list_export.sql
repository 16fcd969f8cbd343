WITH cty AS (SELECT DISTINCT county FROM census_population)
SELECT o.outbreak_id, k.county, o.setting_type,
       CASE WHEN regexp_full_match(o.first_case_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(o.first_case_date, '%m/%d/%Y')::DATE END AS first_case_date,
       o.n_cases, coalesce(o.n_deaths, 0)::INT AS n_deaths, o.status
FROM outbreaks o LEFT JOIN cty k ON lower(trim(o.county)) = lower(trim(k.county))
