-- What upserting the staged batch would do to each book.
WITH matched AS (
    SELECT
        upc,
        nullif(concat_ws(',',
            if(b.item_type IS DISTINCT FROM s.item_type, 'item_type', NULL),
            if(b.category IS DISTINCT FROM s.category, 'category', NULL),
            if(b.rate IS DISTINCT FROM s.rate, 'rate', NULL),
            if(b.price IS DISTINCT FROM s.price, 'price', NULL),
            if(b.price_excl_tax IS DISTINCT FROM s.price_excl_tax, 'price_excl_tax', NULL),
            if(b.price_incl_tax IS DISTINCT FROM s.price_incl_tax, 'price_incl_tax', NULL),
            if(b.tax IS DISTINCT FROM s.tax, 'tax', NULL),
            if(b.stock IS DISTINCT FROM s.stock, 'stock', NULL),
            if(b.reviews IS DISTINCT FROM s.reviews, 'reviews', NULL)
        ), '') AS changed_columns,
        (b.item_type IS NOT NULL AND s.item_type IS NULL)::INTEGER
            + (b.category IS NOT NULL AND s.category IS NULL)::INTEGER
            + (b.rate IS NOT NULL AND s.rate IS NULL)::INTEGER
            + (b.price IS NOT NULL AND s.price IS NULL)::INTEGER
            + (b.price_excl_tax IS NOT NULL AND s.price_excl_tax IS NULL)::INTEGER
            + (b.price_incl_tax IS NOT NULL AND s.price_incl_tax IS NULL)::INTEGER
            + (b.tax IS NOT NULL AND s.tax IS NULL)::INTEGER
            + (b.stock IS NOT NULL AND s.stock IS NULL)::INTEGER
            + (b.reviews IS NOT NULL AND s.reviews IS NULL)::INTEGER AS n_erased
    FROM books AS b JOIN staged_books AS s USING (upc)
)
SELECT upc, if(changed_columns IS NULL, 'same', 'change') AS outcome, changed_columns, n_erased
FROM matched
UNION ALL SELECT upc, 'insert', NULL, 0 FROM staged_books ANTI JOIN books USING (upc)
UNION ALL SELECT upc, 'untouched', NULL, 0 FROM books ANTI JOIN staged_books USING (upc)
