-- The books after the accepted batches that were loaded by the start of May 2022.
-- uses: book_states
SELECT upc, item_type, category, rate, price, price_excl_tax, price_incl_tax, tax, stock, reviews
FROM book_states
WHERE step = 0 OR loaded_at <= TIMESTAMP '2022-05-01 00:00:00'
QUALIFY step = max(step) OVER (PARTITION BY upc)
