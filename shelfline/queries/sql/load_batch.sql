-- The books with the staged batch upserted if it is accepted, beside its verdict.
-- uses: accepted_staging
SELECT *, (FROM staged_verdict) AS verdict FROM books ANTI JOIN accepted_staging USING (upc)
UNION ALL
SELECT
    a.* REPLACE (
        if(b.upc IS NULL, TIMESTAMP '2022-04-01 00:00:00', b.created) AS created,
        if(b.upc IS NULL, TIMESTAMP '2022-04-01 00:00:00', b.updated) AS updated
    ),
    (FROM staged_verdict)
FROM accepted_staging AS a LEFT JOIN books AS b ON a.upc = b.upc
