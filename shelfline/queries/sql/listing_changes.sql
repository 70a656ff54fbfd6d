-- The links in only one of two successive complete crawls of a catalogue.
-- uses: paginated_scan, extract_links
WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY base_url ORDER BY started_at, run_id) AS earlier
    FROM crawl_runs JOIN paginated_scan USING (run_id)
    WHERE stop_reason = 'not_found' AND pages_dropped = 0
    QUALIFY earlier IS NOT NULL
),
links AS (SELECT run_id AS listed_in, url FROM extract_links WHERE url IS NOT NULL),
after AS (SELECT run_id, url, earlier FROM pairs JOIN links ON listed_in = run_id),
before AS (SELECT run_id, url, earlier FROM pairs JOIN links ON listed_in = earlier)
SELECT run_id, url, earlier AS previous_run_id, 'added' AS change_kind
FROM (FROM after EXCEPT FROM before)
UNION ALL
SELECT *, 'removed' FROM (FROM before EXCEPT FROM after)
