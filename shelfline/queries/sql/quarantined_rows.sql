-- The scraped rows that can't be loaded, or that a later row of their batch replaces.
-- uses: batched_rows
WITH inspected AS (
    SELECT row_id, batch_id, upc, CASE
        WHEN has_bad_columns THEN 'bad_columns'
        WHEN has_bad_value THEN 'bad_value'
        WHEN upc IS NULL THEN 'null_key'
    END AS fault
    FROM batched_rows
)
SELECT r.*, CASE
    WHEN i.batch_id IS NULL THEN 'unknown_batch'
    WHEN fault IS NOT NULL THEN fault
    WHEN row_id < max(row_id) OVER (PARTITION BY i.batch_id, i.upc, fault) THEN 'superseded'
END AS reason
FROM batch_rows AS r LEFT JOIN inspected AS i USING (row_id)
QUALIFY reason IS NOT NULL
