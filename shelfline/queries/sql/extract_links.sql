-- The link of every listed card.
-- uses: listed_cards
SELECT run_id, page_no, pos, url FROM listed_cards
