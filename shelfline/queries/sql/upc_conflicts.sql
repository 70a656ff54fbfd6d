-- The codes that several sites offer, with the range of each site's latest price.
WITH offers AS (
    SELECT * FROM batches JOIN batch_rows USING (batch_id)
    WHERE upc IS NOT NULL AND isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY upc, site ORDER BY scraped_at DESC, row_id DESC) = 1
)
SELECT
    upc,
    count(*) AS n_sites,
    min(price) AS min_price,
    max(price) AS max_price,
    first(site ORDER BY price, site) AS cheapest_site,
    last(site ORDER BY scraped_at, row_id) AS latest_site
FROM offers
GROUP BY upc
HAVING n_sites >= 2
