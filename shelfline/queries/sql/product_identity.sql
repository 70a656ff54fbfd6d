-- Product codes grouped by chains of shared urls.
-- It pairs all codes of a group, so it only suits data whose groups are small.
-- uses: fetched_records
WITH RECURSIVE code_urls AS MATERIALIZED (
    SELECT DISTINCT upc, url FROM fetched_records WHERE upc IS NOT NULL
),
connected AS (
    SELECT upc, upc AS other FROM code_urls
    UNION
    SELECT connected.upc, b.upc
    FROM connected JOIN code_urls AS a ON a.upc = other JOIN code_urls AS b ON b.url = a.url
)
SELECT
    connected.upc,
    min(other) AS group_upc,
    count(DISTINCT other) AS n_upcs,
    count(DISTINCT url) AS n_urls
FROM connected JOIN code_urls ON code_urls.upc = other
GROUP BY connected.upc
