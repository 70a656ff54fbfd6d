-- Per url, its complete records and how many differ from the one before.
-- uses: latest_records
SELECT
    url,
    count(*) AS n_visits,
    count(*) FILTER (is_change) AS n_changes,
    max(fetched_at) FILTER (is_change) AS last_changed_at
FROM (
    SELECT
        url,
        fetched_at,
        (upc, item_type, category, rate, price, price_excl_tax, price_incl_tax, tax, stock, reviews)
            AS fields,
        fields != lag(fields) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS is_change
    FROM latest_records
    WHERE missing_fields IS NULL
)
GROUP BY url
