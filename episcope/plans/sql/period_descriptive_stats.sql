WITH {kept_cases},
daily AS (SELECT county, reporteddate AS d, count(*) AS n FROM kept
          WHERE lower(trim(casestatus)) = 'confirmed' AND reporteddate IS NOT NULL GROUP BY ALL),
spine AS (SELECT county, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM daily GROUP BY county),
dense AS (SELECT s.county, s.d, coalesce(n, 0) AS n,
                 row_number() OVER (PARTITION BY s.county ORDER BY s.d DESC) AS rn
          FROM spine s LEFT JOIN daily USING (county, d)),
p AS (SELECT county, CASE WHEN rn <= 7 THEN 'current' ELSE 'previous' END AS period, n FROM dense WHERE rn <= 14)
SELECT county, period, count(*)::BIGINT AS n, avg(n) AS mean, median(n)::DOUBLE AS median,
       stddev_samp(n) AS sd, stddev_samp(n) / sqrt(count(*)) AS se, min(n)::BIGINT AS min, max(n)::BIGINT AS max
FROM p GROUP BY ALL HAVING count(*) >= 2
