WITH known AS (SELECT upper(trim(lineage)) AS lineage, variant, classification FROM variant_lineages),
cases AS (
    SELECT coalesce(k.variant, 'Other lineages') AS variant, s.profileid, max(s.collectiondate) AS latest
    FROM variant_sequences s LEFT JOIN known k ON upper(trim(s.lineage)) = k.lineage
    WHERE trim(s.lineage) <> '' AND s.profileid IS NOT NULL
    GROUP BY ALL),
counts AS (
    SELECT variant, count(*) AS total,
           count(*) FILTER (latest > (SELECT max(collectiondate) FROM variant_sequences) - INTERVAL 28 DAY) AS recent
    FROM cases GROUP BY variant),
variants AS (SELECT variant, min(classification) AS classification FROM known GROUP BY variant)
SELECT variant, classification, coalesce(recent, 0) AS last_28_days,
       coalesce(total, 0) - coalesce(recent, 0) AS history, coalesce(total, 0) AS total
FROM variants FULL JOIN counts USING (variant)
