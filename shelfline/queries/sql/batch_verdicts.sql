-- Whether each batch can be loaded whole, and if not, why.
-- uses: batched_rows
SELECT batch_id, count(row_id) AS n_rows, CASE
    WHEN n_rows = 0 THEN 'empty'
    WHEN bool_or(has_bad_columns) THEN 'bad_columns'
    WHEN bool_or(has_bad_value) THEN 'bad_value'
    WHEN count(upc) < n_rows THEN 'null_key'
    WHEN count(DISTINCT upc) < n_rows THEN 'repeated_key'
    ELSE 'accepted'
END AS verdict
FROM batches LEFT JOIN batched_rows USING (batch_id)
GROUP BY batch_id
