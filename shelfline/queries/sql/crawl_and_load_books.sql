-- The books after upserting each run whose records fit and have no code twice.
-- uses: crawl_catalog
WITH accepted AS (
    SELECT run_id FROM crawl_catalog GROUP BY run_id
    HAVING count(*) = count(DISTINCT upc[:25]) AND bool_and(
        len(rtrim(upc, ' ')) <= 25 AND len(rtrim(item_type, ' ')) <= 25
        AND len(rtrim(category, ' ')) <= 50
    )
),
records AS (
    SELECT * REPLACE (upc[:25] AS upc, item_type[:25] AS item_type, category[:50] AS category)
    FROM crawl_catalog JOIN accepted USING (run_id) JOIN crawl_runs USING (run_id)
),
newest AS (
    SELECT *, min(started_at) OVER (PARTITION BY upc) AS first_at FROM records
    QUALIFY row_number() OVER (PARTITION BY upc ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT
    upc,
    if(n.upc IS NULL, b.item_type, n.item_type) AS item_type,
    if(n.upc IS NULL, b.category, n.category) AS category,
    if(n.upc IS NULL, b.rate, n.rate) AS rate,
    if(n.upc IS NULL, b.price, n.price) AS price,
    if(n.upc IS NULL, b.price_excl_tax, n.price_excl_tax) AS price_excl_tax,
    if(n.upc IS NULL, b.price_incl_tax, n.price_incl_tax) AS price_incl_tax,
    if(n.upc IS NULL, b.tax, n.tax) AS tax,
    if(n.upc IS NULL, b.stock, n.stock) AS stock,
    if(n.upc IS NULL, b.reviews, n.reviews) AS reviews,
    if(b.upc IS NULL, first_at, b.created) AS created,
    if(b.upc IS NULL, first_at, b.updated) AS updated
FROM books AS b FULL JOIN newest AS n USING (upc)
