-- Kept cases: reports in census counties (census spelling), one row per
-- profileid by earliest reporteddate, earliest exported_at, then the rest of
-- the row; used as the leading CTE of the case queries.
cty AS (SELECT DISTINCT county FROM census_population),
matched AS (
  SELECT c.* EXCLUDE (county), c.county AS county_raw, k.county AS county
  FROM case_reports c JOIN cty k ON lower(trim(c.county)) = lower(trim(k.county))),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY profileid ORDER BY
      reporteddate ASC NULLS LAST, exported_at ASC NULLS LAST, first_name ASC NULLS LAST,
      last_name ASC NULLS LAST, date_of_birth ASC NULLS LAST, casestatus ASC NULLS LAST,
      outcome ASC NULLS LAST, county_raw ASC NULLS LAST, deathdate ASC NULLS LAST,
      gender ASC NULLS LAST, age_at_reported ASC NULLS LAST,
      single_race_ethnicity_with_ciis ASC NULLS LAST) AS rn
    FROM matched) WHERE rn = 1)
