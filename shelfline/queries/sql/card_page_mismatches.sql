-- The listed cards whose price or rating differs from their product page's.
-- uses: listed_cards, latest_records
SELECT run_id, page_no, pos, url, card_price, price AS page_price, card_rate, rate AS page_rate
FROM listed_cards JOIN latest_records USING (run_id, url)
WHERE card_price != price OR card_rate != rate
