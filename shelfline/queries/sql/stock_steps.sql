-- Each stock reading with the one before it, and whether the product became low with it.
SELECT
    row_id, upc, scraped_at, stock,
    lag(stock) OVER in_order AS previous_stock,
    lead(scraped_at) OVER in_order AS next_at,
    stock <= 2 AND coalesce(previous_stock > 2, true) AS became_low
FROM batch_rows
WHERE upc IS NOT NULL AND stock IS NOT NULL
WINDOW in_order AS (PARTITION BY upc ORDER BY scraped_at, row_id)
