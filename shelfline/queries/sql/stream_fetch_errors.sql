-- Each site's fetch failures in ten-minute windows.
SELECT
    site,
    time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start,
    count(*) AS n_fetches,
    count(*) FILTER (http_status IS DISTINCT FROM 200 OR html IS NULL) AS n_failed,
    count(*) FILTER (http_status IS NULL) AS n_no_answer,
    count(*) FILTER (http_status IN (429, 503)) AS n_throttled,
    n_failed / n_fetches AS failure_share
FROM (SELECT DISTINCT * FROM product_pages)
GROUP BY site, window_start
