-- The products that a catalogue once had but lacks in its last batch.
SELECT * FROM (
    SELECT
        base_url,
        upc,
        batch_id AS last_batch_id,
        loaded_at AS last_loaded_at,
        dense_rank() OVER (PARTITION BY base_url ORDER BY loaded_at DESC, batch_id DESC) - 1
            AS n_missed
    FROM batches JOIN batch_rows USING (batch_id)
    WHERE upc IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY base_url, upc ORDER BY n_missed) = 1 AND n_missed > 0
