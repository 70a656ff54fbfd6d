-- Where each run's listing stops, and why.
-- uses: good_listings
WITH available AS (
    SELECT run_id, page_no, row_number() OVER (PARTITION BY run_id ORDER BY page_no) AS place
    FROM (SELECT DISTINCT run_id, page_no FROM good_listings WHERE page_no >= 1)
),
reach AS (
    SELECT
        run_id,
        (count(*) FILTER (page_no = place))::INTEGER AS pages_kept,
        count(*) FILTER (page_no > place) AS pages_dropped
    FROM crawl_runs LEFT JOIN available USING (run_id)
    GROUP BY run_id
)
SELECT run_id, pages_kept + 1 AS stop_page, pages_kept, pages_dropped, coalesce((
    SELECT if(http_status = 404, 'not_found', 'error')
    FROM listing_pages AS l
    WHERE l.run_id = reach.run_id AND page_no = pages_kept + 1
    ORDER BY fetched_at DESC, fetch_id DESC
    LIMIT 1
), 'unfetched') AS stop_reason
FROM reach
