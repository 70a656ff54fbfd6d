-- The upsert, with `updated` moved where a value really changes.
-- uses: upsert, merge_preview
SELECT upsert.* REPLACE (
    if(outcome = 'change', TIMESTAMP '2022-04-01 00:00:00', updated) AS updated
)
FROM upsert JOIN merge_preview USING (upc)
