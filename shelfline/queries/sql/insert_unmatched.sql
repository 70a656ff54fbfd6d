-- The staged products that aren't in books, as they would be inserted.
SELECT * REPLACE (
    TIMESTAMP '2022-04-01 00:00:00' AS created, TIMESTAMP '2022-04-01 00:00:00' AS updated
)
FROM staged_books ANTI JOIN books USING (upc)
