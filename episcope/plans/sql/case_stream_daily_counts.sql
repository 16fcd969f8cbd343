WITH {kept_cases}
SELECT county, reporteddate AS date,
       count(*) FILTER (WHERE lower(trim(casestatus)) = 'confirmed')::BIGINT AS confirmed,
       count(*) FILTER (WHERE lower(trim(casestatus)) = 'probable')::BIGINT AS probable
FROM kept WHERE reporteddate IS NOT NULL GROUP BY ALL
