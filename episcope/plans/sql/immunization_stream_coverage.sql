WITH {kept_doses}
SELECT county, count(*)::BIGINT AS doses, sum(p2 + m2 + j1)::BIGINT AS "full",
       100.0 * sum(p2 + m2 + j1) / any_value(eligible) AS full_pct
FROM kd LEFT JOIN elig USING (county) GROUP BY county
