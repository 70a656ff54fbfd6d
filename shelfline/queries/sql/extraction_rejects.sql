-- The good product fetches that lack a field.
-- uses: fetched_records
SELECT fetch_id, run_id, url, missing_fields, len(split(missing_fields, ','))::INTEGER AS n_missing
FROM fetched_records
WHERE missing_fields IS NOT NULL
