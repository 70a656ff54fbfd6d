-- Each book's whole row as it is stored, and after each accepted batch that has it.
-- uses: accepted_rows
WITH RECURSIVE loads AS (
    SELECT *, row_number() OVER (PARTITION BY upc ORDER BY loaded_at, batch_id) AS step
    FROM accepted_rows
),
states AS (
    SELECT
        0::BIGINT AS step, NULL::BIGINT AS batch_id, NULL::TIMESTAMP AS loaded_at,
        books.upc IS NOT NULL AS is_stored, *
    FROM books FULL JOIN (SELECT DISTINCT upc FROM loads) USING (upc)
    UNION ALL
    SELECT
        l.step, l.batch_id, l.loaded_at, true, l.upc,
        if('item_type' IN carried, l.item_type, s.item_type),
        if('category' IN carried, l.category, s.category),
        if('rate' IN carried, l.rate, s.rate),
        if('price' IN carried, l.price, s.price),
        if('price_excl_tax' IN carried, l.price_excl_tax, s.price_excl_tax),
        if('price_incl_tax' IN carried, l.price_incl_tax, s.price_incl_tax),
        if('tax' IN carried, l.tax, s.tax),
        if('stock' IN carried, l.stock, s.stock),
        if('reviews' IN carried, l.reviews, s.reviews),
        if(is_stored, created, l.loaded_at),
        if(is_stored, updated, l.loaded_at)
    FROM states AS s JOIN loads AS l ON l.upc = s.upc AND l.step = s.step + 1
)
SELECT
    *,
    (item_type, category, rate, price, price_excl_tax, price_incl_tax, tax, stock, reviews)
        AS fields,
    row_number() OVER in_order = 1 AS is_first,
    fields IS DISTINCT FROM lag(fields) OVER in_order AS differs
FROM states
WHERE is_stored
WINDOW in_order AS (PARTITION BY upc ORDER BY step)
