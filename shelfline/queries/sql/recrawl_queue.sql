-- The listed links that are new, or whose card has changed since the last run that had them.
-- uses: listed_cards
WITH first_cards AS (
    SELECT * FROM listed_cards
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY page_no, pos) = 1
)
SELECT run_id, url, CASE
    WHEN row_number() OVER in_order = 1 THEN 'new'
    WHEN card_price IS DISTINCT FROM lag(card_price) OVER in_order THEN 'changed'
    WHEN card_rate IS DISTINCT FROM lag(card_rate) OVER in_order THEN 'changed'
END AS reason, card_price, card_rate
FROM first_cards
WINDOW in_order AS (PARTITION BY url ORDER BY started_at, run_id)
QUALIFY reason IS NOT NULL
