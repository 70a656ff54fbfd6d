-- The rows of the accepted batches with only the fields that they carry.
-- uses: accepted_rows
SELECT
    batch_id,
    upc,
    if('item_type' IN carried, item_type, NULL) AS item_type,
    if('category' IN carried, category, NULL) AS category,
    if('rate' IN carried, rate, NULL) AS rate,
    if('price' IN carried, price, NULL) AS price,
    if('price_excl_tax' IN carried, price_excl_tax, NULL) AS price_excl_tax,
    if('price_incl_tax' IN carried, price_incl_tax, NULL) AS price_incl_tax,
    if('tax' IN carried, tax, NULL) AS tax,
    if('stock' IN carried, stock, NULL) AS stock,
    if('reviews' IN carried, reviews, NULL) AS reviews,
    loaded_at AS created,
    loaded_at AS updated
FROM accepted_rows
