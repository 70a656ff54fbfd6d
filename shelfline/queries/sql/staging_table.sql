-- The rows of an accepted batch, or one row with the reason for its refusal.
-- uses: accepted_staging
SELECT a.* EXCLUDE (created, updated), if(verdict = 'accepted', true, NULL) AS has_defaults, verdict
FROM staged_verdict LEFT JOIN accepted_staging AS a ON true
WHERE verdict != 'accepted' OR upc IS NOT NULL
