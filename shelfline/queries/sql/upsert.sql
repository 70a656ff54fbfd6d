-- The books with the staged batch upserted.
SELECT
    upc,
    if(n.upc IS NULL, b.item_type, n.item_type) AS item_type,
    if(n.upc IS NULL, b.category, n.category) AS category,
    if(n.upc IS NULL, b.rate, n.rate) AS rate,
    if(n.upc IS NULL, b.price, n.price) AS price,
    if(n.upc IS NULL, b.price_excl_tax, n.price_excl_tax) AS price_excl_tax,
    if(n.upc IS NULL, b.price_incl_tax, n.price_incl_tax) AS price_incl_tax,
    if(n.upc IS NULL, b.tax, n.tax) AS tax,
    if(n.upc IS NULL, b.stock, n.stock) AS stock,
    if(n.upc IS NULL, b.reviews, n.reviews) AS reviews,
    if(b.upc IS NULL, TIMESTAMP '2022-04-01 00:00:00', b.created) AS created,
    if(b.upc IS NULL, TIMESTAMP '2022-04-01 00:00:00', b.updated) AS updated
FROM books AS b FULL JOIN staged_books AS n USING (upc)
