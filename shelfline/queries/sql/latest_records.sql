-- Per run and url, the record of the latest good fetch.
-- uses: fetched_records
SELECT * FROM fetched_records
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
