-- Kept doses: registry rows once each, in census counties matched from
-- patient_county (trimmed, ignoring case, trailing ' county' dropped), with
-- the vaccination date parsed from MM/dd/yyyy; used as a leading CTE.
cty AS (SELECT DISTINCT county FROM census_population),
dd AS (
  SELECT i.*, CASE WHEN regexp_full_match(i.vaccination_date, '\d{2}/\d{2}/\d{4}')
                   THEN try_strptime(i.vaccination_date, '%m/%d/%Y')::DATE END AS vdate
  FROM (SELECT DISTINCT * FROM immunizations) i),
kd AS (
  SELECT k.county, dd.*,
    (vaccination_code = 'COVID-19 mRNA (PFR)' AND dosage_num = 1)::INT AS p1,
    (vaccination_code = 'COVID-19 mRNA (PFR)' AND dosage_num = 2)::INT AS p2,
    (vaccination_code = 'COVID-19 mRNA (MOD)' AND dosage_num = 1)::INT AS m1,
    (vaccination_code = 'COVID-19 mRNA (MOD)' AND dosage_num = 2)::INT AS m2,
    (vaccination_code = 'COVID-19 Vector-NR (JSN)' AND dosage_num = 1)::INT AS j1
  FROM dd JOIN cty k ON regexp_replace(lower(trim(dd.patient_county)), ' county$', '') = lower(trim(k.county))),
elig AS (SELECT county, sum(population) AS eligible FROM (SELECT DISTINCT county, dimension, category, population FROM census_population)
         WHERE dimension = 'age_group' AND category <> '0-11' GROUP BY county)
