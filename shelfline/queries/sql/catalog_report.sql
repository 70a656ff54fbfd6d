-- The mean price per rating, beside the low-stock summary of all books.
SELECT
    rate,
    avg(price::DOUBLE) AS avg_price,
    (sum(count(*) FILTER (stock <= 2)) OVER ())::BIGINT AS qnt_books,
    max(max(created) FILTER (stock <= 2)) OVER () AS stock_date
FROM books
GROUP BY rate
