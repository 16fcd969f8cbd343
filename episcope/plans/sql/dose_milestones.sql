WITH {kept_doses},
n AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY vdate, patient_id NULLS LAST, dosage_num NULLS LAST,
        patient_first_name NULLS LAST, patient_last_name NULLS LAST, patient_dob NULLS LAST, vaccination_date NULLS LAST,
        clinic_id NULLS LAST, clinic_desc NULLS LAST, clinic_county NULLS LAST, vaccination_code NULLS LAST,
        gender_code NULLS LAST, age_at_1stvaccination NULLS LAST, race_ethnicity NULLS LAST, patient_county NULLS LAST,
        zip_code NULLS LAST, patient_street_number NULLS LAST, patient_street_name NULLS LAST, patient_address NULLS LAST,
        patient_city NULLS LAST) AS milestone,
      min(vdate) OVER (PARTITION BY county) AS first_date
      FROM kd WHERE vdate IS NOT NULL)
SELECT county, milestone, vdate AS date, patient_id, dosage_num, vaccination_code,
       vdate - coalesce(lag(vdate) OVER (PARTITION BY county ORDER BY milestone), first_date) AS days_taken
FROM n WHERE milestone % 1000 = 0
