-- The books after all accepted batches.
-- uses: book_states
SELECT
    upc, item_type, category, rate, price, price_excl_tax, price_incl_tax, tax, stock, reviews,
    created, updated
FROM book_states
QUALIFY step = max(step) OVER (PARTITION BY upc)
