-- Per run: its links, those that gave no record, and the pages that no link names.
-- uses: extract_links, latest_records
SELECT
    run_id,
    count(pos) AS n_links,
    count(pos) FILTER (url IS NULL) AS n_no_url,
    count(pos) FILTER (url IS NOT NULL AND fetch_id IS NULL) AS n_unfetched,
    count(pos) FILTER (missing_fields IS NOT NULL) AS n_unreadable,
    count(url) FILTER (pos >= 0) - count(DISTINCT url) FILTER (pos >= 0) AS n_repeated,
    count(fetch_id) FILTER (pos IS NULL) AS n_unlisted,
    n_no_url = 0 AND n_unfetched = 0 AND n_unreadable = 0 AS passed
FROM crawl_runs LEFT JOIN (
    SELECT * FROM extract_links FULL JOIN latest_records USING (run_id, url)
) USING (run_id)
GROUP BY run_id
