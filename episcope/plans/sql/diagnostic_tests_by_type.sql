WITH cty AS (SELECT DISTINCT county FROM census_population),
r AS (SELECT k.county, r.* EXCLUDE (county) FROM lab_rollup r
      JOIN cty k ON lower(trim(r.county)) = lower(trim(k.county))),
d AS (SELECT county, dateadded AS date,
             coalesce(sum(n_tests) FILTER (WHERE test_type = 'PCR'), 0) AS pcr,
             coalesce(sum(n_tests) FILTER (WHERE test_type = 'serology'), 0) AS serology,
             coalesce(sum(n_tests) FILTER (WHERE test_type = 'antigen'), 0) AS antigen
      FROM r GROUP BY ALL)
SELECT county, date,
  pcr::BIGINT AS pcr, CASE WHEN count(*) OVER w = 7 THEN avg(pcr) OVER w ELSE 0 END AS pcr_avg7,
  serology::BIGINT AS serology, CASE WHEN count(*) OVER w = 7 THEN avg(serology) OVER w ELSE 0 END AS serology_avg7,
  antigen::BIGINT AS antigen, CASE WHEN count(*) OVER w = 7 THEN avg(antigen) OVER w ELSE 0 END AS antigen_avg7
FROM d WINDOW w AS (PARTITION BY county ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
