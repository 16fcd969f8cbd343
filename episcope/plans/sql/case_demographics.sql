WITH {kept_cases},
k AS (SELECT * FROM kept WHERE gender IS NULL OR gender <> 'Unknown'),
long AS (
  SELECT county, 'age' AS dimension,
         CASE WHEN age_at_reported IS NULL THEN 'Unknown'
              WHEN age_at_reported >= 80 THEN '80+'
              WHEN age_at_reported >= 0 THEN (age_at_reported // 10 * 10)::VARCHAR || '-' || (age_at_reported // 10 * 10 + 9)::VARCHAR
         END AS category FROM k
  UNION ALL SELECT county, 'sex', coalesce(gender, 'Unknown') FROM k
  UNION ALL SELECT county, 'race',
         CASE WHEN single_race_ethnicity_with_ciis IS NULL OR single_race_ethnicity_with_ciis = 'Unknown' THEN 'Unknown'
              WHEN single_race_ethnicity_with_ciis = 'White - Non Hispanic' THEN 'White'
              WHEN single_race_ethnicity_with_ciis = 'Hispanic, All Races' THEN 'Hispanic/Latinx'
              ELSE 'Other' END FROM k)
SELECT county, dimension, category, count(*)::BIGINT AS cases FROM long GROUP BY ALL
