WITH z AS (SELECT DISTINCT category AS zip, population FROM census_population WHERE dimension = 'zip_code_18_plus'),
d AS (
  SELECT nullif(regexp_extract(zip_code, '(\d{5})', 1), '') AS zip, try_strptime(vaccination_date, '%m/%d/%Y')::DATE AS date,
         ((vaccination_code IN ('COVID-19 mRNA (PFR)', 'COVID-19 mRNA (MOD)') AND dosage_num = 2)
          OR (vaccination_code = 'COVID-19 Vector-NR (JSN)' AND dosage_num = 1))::INT AS f
  FROM (SELECT DISTINCT * FROM immunizations)
  WHERE regexp_full_match(vaccination_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(vaccination_date, '%m/%d/%Y') IS NOT NULL),
k AS (SELECT d.* FROM d JOIN z USING (zip)),
b AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM k),
daily AS (SELECT zip, date, sum(f) AS f FROM k GROUP BY ALL),
dense AS (SELECT z.zip, b.date, z.population, coalesce(daily.f, 0) AS f FROM z CROSS JOIN b LEFT JOIN daily USING (zip, date)),
c AS (SELECT *, sum(f) OVER (PARTITION BY zip ORDER BY date) AS fc FROM dense),
x AS (SELECT *, 100.0 * fc / population AS fp FROM c)
SELECT zip, date, fc::BIGINT AS full_cum,
       CASE WHEN fp = 0 THEN 0.0 ELSE round(fp, (2 - floor(log10(abs(fp))))::INT) END AS full_pct
FROM x
