WITH {kept_doses},
l AS (SELECT county, sum(p1) p1, sum(p2) p2, sum(m1) m1, sum(m2) m2, sum(j1) j1, count(*) doses FROM kd GROUP BY county)
SELECT county, p1::BIGINT AS p1, p2::BIGINT AS p2, m1::BIGINT AS m1, m2::BIGINT AS m2, j1::BIGINT AS j1,
       doses::BIGINT AS doses, (p2 + m2 + j1)::BIGINT AS "full", ((p1 - p2) + (m1 - m2))::BIGINT AS partial,
       100.0 * (p2 + m2 + j1) / eligible AS full_pct, 100.0 * ((p1 - p2) + (m1 - m2)) / eligible AS partial_pct,
       100.0 * ((p1 - p2) + (m1 - m2)) / eligible + 100.0 * (p2 + m2 + j1) / eligible AS atleast1_pct
FROM l LEFT JOIN elig USING (county)
