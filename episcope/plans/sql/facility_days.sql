-- Facility-days: census rows once each with an M/d/yyyy date, one row per
-- facility and day (largest total_beds_occ, then covid_pac, then the rest).
fd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, day ORDER BY
      total_beds_occ DESC NULLS LAST, covid_pac DESC NULLS LAST, date NULLS LAST, icu NULLS LAST,
      vent NULLS LAST, incub_24 NULLS LAST, covid_pac_trans NULLS LAST, licensed_beds NULLS LAST,
      prop_occ NULLS LAST) AS rn
    FROM (SELECT DISTINCT h.*, try_strptime(h.date, '%m/%d/%Y')::DATE AS day FROM hospital_census h
          WHERE regexp_full_match(h.date, '\d{1,2}/\d{1,2}/\d{4}')) WHERE day IS NOT NULL)
  WHERE rn = 1)
