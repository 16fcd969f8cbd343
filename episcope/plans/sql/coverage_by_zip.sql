WITH z AS (SELECT DISTINCT category AS zip, population FROM census_population WHERE dimension = 'zip_code_18_plus'),
d AS (
  SELECT i.*, nullif(regexp_extract(zip_code, '(\d{5})', 1), '') AS zip,
    (vaccination_code = 'COVID-19 mRNA (PFR)' AND dosage_num = 1)::INT AS p1,
    (vaccination_code = 'COVID-19 mRNA (PFR)' AND dosage_num = 2)::INT AS p2,
    (vaccination_code = 'COVID-19 mRNA (MOD)' AND dosage_num = 1)::INT AS m1,
    (vaccination_code = 'COVID-19 mRNA (MOD)' AND dosage_num = 2)::INT AS m2,
    (vaccination_code = 'COVID-19 Vector-NR (JSN)' AND dosage_num = 1)::INT AS j1
  FROM (SELECT DISTINCT * FROM immunizations) i),
l AS (SELECT zip, sum(p1) p1, sum(p2) p2, sum(m1) m1, sum(m2) m2, sum(j1) j1 FROM d WHERE zip IS NOT NULL GROUP BY zip),
t AS (SELECT zip, patient_city AS town FROM (
        SELECT zip, patient_city, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, patient_city) AS rn
        FROM d WHERE zip IS NOT NULL AND patient_city IS NOT NULL GROUP BY zip, patient_city) WHERE rn = 1),
x AS (SELECT z.zip, t.town, z.population, coalesce(p1, 0) p1, coalesce(p2, 0) p2, coalesce(m1, 0) m1,
             coalesce(m2, 0) m2, coalesce(j1, 0) j1 FROM z LEFT JOIN l USING (zip) LEFT JOIN t USING (zip)),
y AS (SELECT *, p2 + m2 + j1 AS "full", 100.0 * (p2 + m2 + j1) / population AS fp FROM x)
SELECT zip, town, "full"::BIGINT AS "full",
       CASE WHEN fp = 0 THEN 0.0 ELSE round(fp, (2 - floor(log10(abs(fp))))::INT) END AS full_pct,
       population::BIGINT AS population, p1::BIGINT AS p1, p2::BIGINT AS p2, m1::BIGINT AS m1, m2::BIGINT AS m2, j1::BIGINT AS j1
FROM y
