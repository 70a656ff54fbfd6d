-- The null and repeated codes within each batch.
SELECT
    batch_id,
    upc,
    if(upc IS NULL, 'null_key', 'repeated_key') AS problem,
    count(*) AS n_rows,
    min(row_id) AS first_row_id
FROM batch_rows
GROUP BY batch_id, upc
HAVING upc IS NULL OR count(*) > 1
