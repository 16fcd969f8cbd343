WITH {kept_cases},
c AS (SELECT county, reporteddate AS date, DATE '2021-06-15' - reporteddate AS age,
             greatest((exported_at AT TIME ZONE 'UTC')::DATE - reporteddate, 0) AS delay,
             (exported_at AT TIME ZONE 'UTC')::DATE <= DATE '2021-06-15' AS known
      FROM kept WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate <= DATE '2021-06-15'),
p AS (SELECT d, coalesce(count(*) FILTER (delay = d) / nullif(count(*), 0)::DOUBLE, 0) AS p
      FROM range(0, 2000) r(d) JOIN c ON age >= d AND delay <= d AND known GROUP BY d),
f AS (SELECT age, coalesce(product(1 - p), 1.0) AS complete FROM (SELECT DISTINCT age FROM c) LEFT JOIN p ON d > age GROUP BY age)
SELECT county, date, count(*) FILTER (known) AS known, count(*) AS final, complete,
       CASE WHEN complete <> 0 THEN count(*) FILTER (known) / complete END AS expected
FROM c JOIN f USING (age) GROUP BY county, date, complete
