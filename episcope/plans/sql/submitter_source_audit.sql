WITH l AS (
  SELECT upper(trim(submitter)) AS submitter, source_class, active_from FROM submitter_sources WHERE trim(submitter) <> ''
  QUALIFY row_number() OVER (PARTITION BY upper(trim(submitter)) ORDER BY active_from, source_class) = 1),
t AS (SELECT upper(trim(submitter)) AS submitter, specimen_id, collectiondate FROM lab_tests WHERE trim(submitter) <> '')
SELECT submitter, any_value(source_class) AS source_class, any_value(active_from) AS active_from,
       count(DISTINCT specimen_id) AS tests,
       count(DISTINCT CASE WHEN collectiondate >= active_from THEN specimen_id END) AS in_force,
       count(DISTINCT CASE WHEN collectiondate < active_from THEN specimen_id END) AS too_early,
       min(collectiondate) AS first_test, max(collectiondate) AS last_test
FROM t FULL JOIN l USING (submitter) GROUP BY submitter
