WITH {facility_days}
SELECT facility_id, day AS date,
  coalesce(last_value(covid_pac IGNORE NULLS) OVER b, first_value(covid_pac IGNORE NULLS) OVER a)::INT AS covid_pac,
  coalesce(last_value(total_beds_occ IGNORE NULLS) OVER b, first_value(total_beds_occ IGNORE NULLS) OVER a)::INT AS total_beds_occ
FROM fd WINDOW b AS (PARTITION BY facility_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               a AS (PARTITION BY facility_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
