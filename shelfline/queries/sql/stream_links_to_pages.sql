-- Each fetched card's link with the first good fetch of it within the next hour.
-- uses: fetched_cards, good_products
SELECT c.fetch_id AS listing_fetch_id, pos, c.url, p.fetch_id AS product_fetch_id, p.fetched_at
FROM fetched_cards AS c LEFT JOIN good_products AS p
    ON p.run_id = c.run_id AND p.url = c.url
    AND p.fetched_at BETWEEN c.fetched_at AND c.fetched_at + INTERVAL 1 HOUR
WHERE c.url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.fetch_id, pos ORDER BY p.fetched_at, p.fetch_id) = 1
