WITH {kept_cases},
ob AS (SELECT k.county, date_trunc('month', try_strptime(o.first_case_date, '%m/%d/%Y'))::DATE AS month, 1 AS o, 0 AS c
       FROM outbreaks o JOIN cty k ON lower(trim(o.county)) = lower(trim(k.county))
       WHERE regexp_full_match(o.first_case_date, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(o.first_case_date, '%m/%d/%Y') IS NOT NULL),
cs AS (SELECT county, date_trunc('month', reporteddate)::DATE AS month, 0 AS o, 1 AS c FROM kept
       WHERE lower(trim(casestatus)) IN ('confirmed', 'probable') AND reporteddate IS NOT NULL)
SELECT county, month, sum(o)::BIGINT AS outbreaks, sum(c)::BIGINT AS cases FROM (SELECT * FROM ob UNION ALL SELECT * FROM cs) GROUP BY ALL
