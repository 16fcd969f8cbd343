WITH {kept_doses},
d AS (SELECT county, vdate AS date, count(*) AS n FROM kd WHERE vdate IS NOT NULL GROUP BY ALL)
SELECT county, date_trunc('month', date)::DATE AS month, sum(n)::BIGINT AS total, median(n)::DOUBLE AS median_daily,
       max(n)::BIGINT AS max_daily, min(n)::BIGINT AS min_daily, avg(n) AS mean_daily, count(*)::BIGINT AS days
FROM d GROUP BY ALL
