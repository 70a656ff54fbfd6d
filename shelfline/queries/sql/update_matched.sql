-- The books with price and stock taken from the staged batch.
SELECT b.* REPLACE (s.price AS price, s.stock AS stock)
FROM books AS b JOIN staged_books AS s USING (upc)
UNION ALL
SELECT * FROM books ANTI JOIN staged_books USING (upc)
