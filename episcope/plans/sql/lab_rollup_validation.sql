WITH c AS (SELECT *, count(*) AS copies FROM lab_rollup GROUP BY ALL),
d AS (SELECT lab_id, dateadded AS date, sum(copies) AS rows, sum(n_tests) AS s,
             min(total_tests) AS lo, max(total_tests) AS hi,
             bool_or(coalesce(n_positive > n_tests, false)) AS pe, max(copies) AS mc
      FROM c GROUP BY lab_id, dateadded)
SELECT lab_id, date, 'total_mismatch' AS rule, rows::BIGINT AS rows FROM d WHERE s <> lo OR s <> hi
UNION ALL SELECT lab_id, date, 'total_varies', rows::BIGINT FROM d WHERE lo <> hi
UNION ALL SELECT lab_id, date, 'positive_exceeds', rows::BIGINT FROM d WHERE pe
UNION ALL SELECT lab_id, date, 'repeated_row', rows::BIGINT FROM d WHERE mc > 1
