-- The good product fetches from which all ten fields can be read.
-- uses: fetched_records
SELECT * EXCLUDE (site, http_status, missing_fields)
FROM fetched_records
WHERE missing_fields IS NULL
