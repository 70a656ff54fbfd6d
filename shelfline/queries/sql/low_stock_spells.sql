-- Each stretch of readings in which a product was low on stock.
-- uses: stock_steps
SELECT
    upc,
    spell_no,
    min(scraped_at) AS low_from,
    last(next_at ORDER BY scraped_at, row_id) AS refilled_at,
    count(*) AS n_readings,
    min(stock) AS min_stock
FROM (
    SELECT *, (count(*) FILTER (became_low) OVER in_order)::INTEGER AS spell_no
    FROM stock_steps
    WHERE stock <= 2
    WINDOW in_order AS (PARTITION BY upc ORDER BY scraped_at, row_id)
)
GROUP BY upc, spell_no
