-- The report over each scraped product's last usable rating, price and stock.
-- uses: conform_batch_rows
WITH products AS (
    SELECT
        last(c.rate ORDER BY scraped_at, row_id) FILTER (c.rate IS NOT NULL) AS rate,
        last(c.price ORDER BY scraped_at, row_id) FILTER (c.price IS NOT NULL) AS price,
        last(c.stock ORDER BY scraped_at, row_id) FILTER (c.stock IS NOT NULL) AS stock,
        min(scraped_at) AS created
    FROM batch_rows AS r JOIN conform_batch_rows AS c USING (row_id)
    WHERE r.upc IS NOT NULL
    GROUP BY r.upc
)
SELECT
    rate,
    avg(price::DOUBLE) AS avg_price,
    (sum(count(*) FILTER (stock <= 2)) OVER ())::BIGINT AS qnt_books,
    max(max(created) FILTER (stock <= 2)) OVER () AS stock_date
FROM products
GROUP BY rate
