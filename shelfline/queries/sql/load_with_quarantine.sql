-- The books after all sound rows, of which a batch's last counts for each code.
-- uses: batched_rows
WITH kept AS (
    SELECT * FROM batched_rows
    WHERE NOT has_bad_columns AND NOT has_bad_value AND upc IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_id, upc)
),
loads AS (
    SELECT upc, min(loaded_at) AS first_at, list(kept ORDER BY loaded_at, batch_id) AS in_order
    FROM kept
    GROUP BY upc
)
SELECT
    upc,
    list_cat([item_type], [r.item_type FOR r IN in_order IF 'item_type' IN r.carried])[-1]
        AS item_type,
    list_cat([category], [r.category FOR r IN in_order IF 'category' IN r.carried])[-1]
        AS category,
    list_cat([rate], [r.rate FOR r IN in_order IF 'rate' IN r.carried])[-1]
        AS rate,
    list_cat([price], [r.price FOR r IN in_order IF 'price' IN r.carried])[-1]
        AS price,
    list_cat([price_excl_tax], [r.price_excl_tax FOR r IN in_order
        IF 'price_excl_tax' IN r.carried])[-1]
        AS price_excl_tax,
    list_cat([price_incl_tax], [r.price_incl_tax FOR r IN in_order
        IF 'price_incl_tax' IN r.carried])[-1]
        AS price_incl_tax,
    list_cat([tax], [r.tax FOR r IN in_order IF 'tax' IN r.carried])[-1]
        AS tax,
    list_cat([stock], [r.stock FOR r IN in_order IF 'stock' IN r.carried])[-1]
        AS stock,
    list_cat([reviews], [r.reviews FOR r IN in_order IF 'reviews' IN r.carried])[-1]
        AS reviews,
    if(books.upc IS NULL, first_at, created) AS created,
    if(books.upc IS NULL, first_at, updated) AS updated
FROM books FULL JOIN loads USING (upc)
