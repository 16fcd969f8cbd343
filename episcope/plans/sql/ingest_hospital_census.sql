WITH {facility_days}
SELECT facility_id, day AS date, icu, vent, incub_24, covid_pac, covid_pac_trans, total_beds_occ, licensed_beds,
       CASE WHEN total_beds_occ IS NOT NULL THEN 100.0 * total_beds_occ / nullif(licensed_beds, 0) END AS prop_occ
FROM fd
