-- Each page's latest good fetch, or else its latest attempt, and how many other rows it had.
WITH fetches AS (
    SELECT 'listing' AS kind, page_no::VARCHAR AS page, * EXCLUDE (page_no) FROM listing_pages
    UNION ALL BY NAME
    SELECT 'product' AS kind, url AS page, * EXCLUDE (site) FROM product_pages
)
SELECT
    kind, fetch_id, run_id, url, fetched_at, http_status, html,
    count(*) OVER (PARTITION BY kind, run_id, page) - 1 AS n_removed
FROM fetches
QUALIFY 1 = row_number() OVER (
    PARTITION BY kind, run_id, page
    ORDER BY (http_status = 200 AND html IS NOT NULL) IS true DESC, fetched_at DESC, fetch_id DESC
)
