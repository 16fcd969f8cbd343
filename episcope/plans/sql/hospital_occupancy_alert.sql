WITH {facility_days},
d AS (SELECT day AS date, 100.0 * sum(total_beds_occ) / nullif(sum(licensed_beds) FILTER (WHERE total_beds_occ IS NOT NULL), 0) AS p
      FROM fd GROUP BY day),
l AS (SELECT * FROM d WHERE p IS NOT NULL ORDER BY date DESC LIMIT 1)
SELECT date, p AS occupancy_pct, printf('%.1f', round(p, 1)) AS metric,
       CASE WHEN p >= 80 THEN 'Level Red: Severe Risk' ELSE 'Level Blue: Caution' END AS status
FROM l
