WITH {facility_days},
d AS (SELECT day AS date, count(*) AS facilities, coalesce(sum(covid_pac), 0) AS covid_pac, coalesce(sum(icu), 0) AS icu,
             coalesce(sum(vent), 0) AS vent, coalesce(sum(total_beds_occ), 0) AS tbo,
             coalesce(sum(licensed_beds) FILTER (WHERE total_beds_occ IS NOT NULL), 0) AS lb
      FROM fd GROUP BY day)
SELECT date, facilities::BIGINT AS facilities, covid_pac::BIGINT AS covid_pac, icu::BIGINT AS icu, vent::BIGINT AS vent,
       tbo::BIGINT AS total_beds_occ, lb::BIGINT AS licensed_beds, 100.0 * tbo / nullif(lb, 0) AS occupancy_pct
FROM d
