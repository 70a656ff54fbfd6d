-- The cards of the latest good fetch of each page before the listing stops.
-- uses: good_listings, fetched_cards, paginated_scan
SELECT fetched_cards.* EXCLUDE (fetch_id, fetched_at)
FROM fetched_cards JOIN paginated_scan USING (run_id)
WHERE page_no BETWEEN 1 AND pages_kept AND fetch_id IN (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM good_listings GROUP BY run_id, page_no
)
