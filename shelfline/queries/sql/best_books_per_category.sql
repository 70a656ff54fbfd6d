-- Each category's ten best books in stock.
SELECT
    category,
    (row_number() OVER (
        PARTITION BY category ORDER BY rate DESC, reviews DESC NULLS LAST, price NULLS LAST, upc
    ))::INTEGER AS place,
    upc, rate, reviews, price
FROM books
WHERE stock > 0 AND rate IS NOT NULL
QUALIFY place <= 10
