-- The runs in which a site's attribute table had other headers than usual.
-- uses: good_products, table_cells
WITH layouts AS (
    SELECT
        site, run_id, fetch_id, fetched_at,
        string_agg(coalesce(header_text, ''), '|' ORDER BY pos) AS layout
    FROM good_products JOIN table_cells USING (fetch_id)
    WHERE pos <= 6
    GROUP BY ALL
),
usual AS (
    SELECT site, layout AS usual_layout FROM layouts GROUP BY site, layout
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, layout) = 1
)
SELECT site, run_id, layout, usual_layout, count(*) AS n_fetches, min(fetched_at) AS first_seen_at
FROM layouts JOIN usual USING (site)
WHERE layout != usual_layout
GROUP BY ALL
