-- The staged rows, cut to their columns' lengths, if their batch is accepted.
-- uses: staged_verdict
SELECT * REPLACE (upc[:25] AS upc, item_type[:25] AS item_type, category[:50] AS category)
FROM staged_books
WHERE (FROM staged_verdict) = 'accepted'
