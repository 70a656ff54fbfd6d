-- Conformed rows with their batch, and whether its columns or their own values are bad.
-- uses: conform_batch_rows
SELECT
    batch_id, loaded_at, carried, c.*,
    NOT list_contains(carried, 'upc') OR len(carried) != len(list_intersect(carried, [
        'upc', 'item_type', 'category', 'rate', 'price',
        'price_excl_tax', 'price_incl_tax', 'tax', 'stock', 'reviews'
    ])) AS has_bad_columns,
    coalesce(list_has_any(split(bad_columns, ','), carried), false) AS has_bad_value
FROM batches JOIN batch_rows USING (batch_id) JOIN conform_batch_rows AS c USING (row_id)
