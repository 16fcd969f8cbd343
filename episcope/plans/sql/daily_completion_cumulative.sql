WITH {kept_doses},
d AS (SELECT county, vdate AS date, count(*) AS completed FROM kd
      WHERE vdate IS NOT NULL AND ((vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND dosage_num = 2)
                                   OR vaccination_code = 'COVID-19 Vector-NR (JSN)') GROUP BY ALL),
c AS (SELECT *, sum(completed) OVER (PARTITION BY county ORDER BY date) AS cum FROM d)
SELECT county, date, completed::BIGINT AS completed, cum::BIGINT AS completed_cum, 100.0 * cum / eligible AS pct
FROM c LEFT JOIN elig USING (county)
