-- The periods during which each product kept one price.
WITH readings AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER in_order AS is_change
    FROM batch_rows
    WHERE upc IS NOT NULL AND isfinite(price)
    WINDOW in_order AS (PARTITION BY upc ORDER BY scraped_at, row_id)
),
numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER in_order)::INTEGER AS period_no
    FROM readings
    WINDOW in_order AS (PARTITION BY upc ORDER BY scraped_at, row_id)
)
SELECT
    upc,
    period_no,
    price,
    lag(price) OVER by_period AS previous_price,
    min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER by_period AS valid_to,
    count(*) AS n_readings
FROM numbered
GROUP BY upc, period_no, price
WINDOW by_period AS (PARTITION BY upc ORDER BY period_no)
