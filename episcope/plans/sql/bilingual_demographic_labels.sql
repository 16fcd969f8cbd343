WITH {kept_cases},
k AS (SELECT * FROM kept WHERE gender IS NULL OR gender <> 'Unknown'),
long AS (
  SELECT county, 'sex' AS dimension, coalesce(gender, 'Unknown') AS category FROM k
  UNION ALL SELECT county, 'race',
         CASE WHEN single_race_ethnicity_with_ciis IS NULL OR single_race_ethnicity_with_ciis = 'Unknown' THEN 'Unknown'
              WHEN single_race_ethnicity_with_ciis = 'White - Non Hispanic' THEN 'White'
              WHEN single_race_ethnicity_with_ciis = 'Hispanic, All Races' THEN 'Hispanic/Latinx'
              ELSE 'Other' END FROM k),
c AS (SELECT county, dimension, category, count(*)::BIGINT AS cases FROM long GROUP BY ALL)
SELECT county, dimension, category, coalesce(t.translation, category) AS label_es, cases
FROM c LEFT JOIN label_translations t ON t.term = c.category
