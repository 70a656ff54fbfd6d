-- The mean price of each rating's titles. Beside it, the same on every row: how many titles of any
-- rating are low on stock, and when the newest of those was inserted.
SELECT
    rate,
    avg(price) AS avg_price,
    (SELECT count(*) FROM IDENTIFIER(:books) WHERE stock <= :low_stock) AS qnt_books,
    (SELECT max(created) FROM IDENTIFIER(:books) WHERE stock <= :low_stock) AS stock_date
FROM IDENTIFIER(:books)
GROUP BY rate;
