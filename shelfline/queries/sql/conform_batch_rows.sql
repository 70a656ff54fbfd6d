-- Scraped rows in the types of books, with the names of the values that don't fit.
WITH converted AS (
    SELECT
        row_id,
        if(len(rtrim(upc, ' ')) <= 25, upc[:25], NULL) AS upc,
        if(len(rtrim(item_type, ' ')) <= 25, item_type[:25], NULL) AS item_type,
        if(len(rtrim(category, ' ')) <= 50, category[:50], NULL) AS category,
        try_cast(rate AS INTEGER) AS rate,
        try_cast(if(isfinite(price), price, NULL) AS FLOAT) AS price,
        try_cast(regexp_extract(COLUMNS('.*tax'), '^\s*(-?\d+(\.\d+)?)\s*$', 1) AS FLOAT) AS "\0",
        try_cast(stock AS INTEGER) AS stock,
        try_cast(reviews AS INTEGER) AS reviews
    FROM batch_rows
)
SELECT c.*, nullif(concat_ws(',',
    if(r.upc IS NOT NULL AND c.upc IS NULL, 'upc', NULL),
    if(r.item_type IS NOT NULL AND c.item_type IS NULL, 'item_type', NULL),
    if(r.category IS NOT NULL AND c.category IS NULL, 'category', NULL),
    if(r.rate IS NOT NULL AND c.rate IS NULL, 'rate', NULL),
    if(r.price IS NOT NULL AND c.price IS NULL, 'price', NULL),
    if(r.price_excl_tax IS NOT NULL AND c.price_excl_tax IS NULL, 'price_excl_tax', NULL),
    if(r.price_incl_tax IS NOT NULL AND c.price_incl_tax IS NULL, 'price_incl_tax', NULL),
    if(r.tax IS NOT NULL AND c.tax IS NULL, 'tax', NULL),
    if(r.stock IS NOT NULL AND c.stock IS NULL, 'stock', NULL),
    if(r.reviews IS NOT NULL AND c.reviews IS NULL, 'reviews', NULL)
), '') AS bad_columns
FROM batch_rows AS r JOIN converted AS c USING (row_id)
