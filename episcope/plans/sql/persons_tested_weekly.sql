WITH cty AS (SELECT DISTINCT county FROM census_population),
m AS (SELECT k.county, date_trunc('week', t.dateadded)::DATE AS week, t.specimen_id,
             lower(trim(t.result)) AS res, lower(trim(first_name)) AS fn, lower(trim(last_name)) AS ln,
             lower(trim(date_of_birth)) AS dob
      FROM lab_tests t JOIN cty k ON lower(trim(t.county)) = lower(trim(k.county))
      WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL)
SELECT county, week, count(DISTINCT (fn, ln, dob))::BIGINT AS persons,
       count(DISTINCT specimen_id)::BIGINT AS tests,
       count(DISTINCT (fn, ln, dob)) FILTER (WHERE res = 'positive')::BIGINT AS positive_persons
FROM m GROUP BY ALL
