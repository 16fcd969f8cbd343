WITH {facility_days},
spine AS (SELECT facility_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM fd GROUP BY facility_id),
j AS (SELECT s.facility_id, s.date, f.covid_pac, f.icu, f.vent, f.total_beds_occ, f.facility_id IS NOT NULL AS reported
      FROM spine s LEFT JOIN fd f ON f.facility_id = s.facility_id AND f.day = s.date)
SELECT facility_id, date,
  last_value(covid_pac IGNORE NULLS) OVER w::INT AS covid_pac, last_value(icu IGNORE NULLS) OVER w::INT AS icu,
  last_value(vent IGNORE NULLS) OVER w::INT AS vent, last_value(total_beds_occ IGNORE NULLS) OVER w::INT AS total_beds_occ,
  reported
FROM j WINDOW w AS (PARTITION BY facility_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
