-- The conformed rows of the accepted batches.
-- uses: batched_rows, batch_verdicts
SELECT batched_rows.*
FROM batched_rows JOIN batch_verdicts USING (batch_id)
WHERE verdict = 'accepted'
