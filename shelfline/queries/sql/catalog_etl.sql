-- The report over the books with every crawl run loaded.
-- uses: crawl_and_load_books
SELECT
    rate,
    avg(price::DOUBLE) AS avg_price,
    (sum(count(*) FILTER (stock <= 2)) OVER ())::BIGINT AS qnt_books,
    max(max(created) FILTER (stock <= 2)) OVER () AS stock_date
FROM crawl_and_load_books
GROUP BY rate
