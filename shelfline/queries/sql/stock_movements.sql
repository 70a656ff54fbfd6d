-- Each product's falls and rises in stock, and how long its stock will last.
WITH readings AS (
    SELECT *, stock - lag(stock, 1, stock) OVER in_order AS step
    FROM batch_rows
    WHERE upc IS NOT NULL AND try_cast(stock AS INTEGER) IS NOT NULL
    WINDOW in_order AS (PARTITION BY upc ORDER BY scraped_at, row_id)
)
SELECT
    upc,
    sum(if(step < 0, -step, 0))::BIGINT AS units_sold,
    sum(if(step > 0, step, 0))::BIGINT AS units_restocked,
    count(*) FILTER (step > 0) AS n_restocks,
    last(stock ORDER BY scraped_at, row_id)::INTEGER AS last_stock,
    last_stock * (nullif(epoch_us(max(scraped_at)) - epoch_us(min(scraped_at)), 0) / 86400e6)
        / nullif(units_sold, 0) AS days_of_cover
FROM readings
GROUP BY upc
