WITH {kept_doses},
d AS (SELECT county, vdate AS date, count(*) AS n FROM kd WHERE vdate IS NOT NULL GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY date) AS pos FROM d),
b AS (SELECT county, ((pos - 36) // 7 + 1)::INT AS block, min(date) AS first_date, max(date) AS last_date,
             sum(n) AS doses, count(*) AS days FROM p WHERE pos > 35 GROUP BY ALL)
SELECT county, block, first_date, last_date, doses::BIGINT AS doses FROM b WHERE days = 7
