-- Every distinct state of every book, with the time during which it held.
-- uses: book_states
SELECT
    upc,
    (row_number() OVER in_order)::INTEGER AS version_no,
    item_type, category, rate, price, price_excl_tax, price_incl_tax, tax, stock, reviews,
    loaded_at AS valid_from,
    lead(loaded_at) OVER in_order AS valid_to
FROM book_states
WHERE is_first OR differs
WINDOW in_order AS (PARTITION BY upc ORDER BY step)
