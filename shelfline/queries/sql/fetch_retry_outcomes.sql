-- Per site, how many pages came at once, came after retries or were lost.
WITH targets AS (
    SELECT
        site,
        count(*) AS n,
        first(is_good ORDER BY fetched_at, fetch_id) AS came_at_once,
        (epoch_us(min(fetched_at) FILTER (is_good)) - epoch_us(min(fetched_at))) / 1e6 AS waited
    FROM (
        SELECT DISTINCT *, coalesce(http_status = 200 AND html IS NOT NULL, false) AS is_good
        FROM product_pages
    )
    GROUP BY site, run_id, url
)
SELECT
    site,
    sum(n)::BIGINT AS n_attempts,
    count(*) FILTER (came_at_once) AS n_first_try,
    count(waited) FILTER (NOT came_at_once) AS n_recovered,
    count(*) FILTER (waited IS NULL) AS n_lost,
    avg(waited) FILTER (NOT came_at_once) AS avg_recovery_seconds
FROM targets
GROUP BY site
