-- Whether each crawl run is loaded, and if not, why.
-- uses: extract_links, latest_records, crawl_catalog
WITH failures AS (
    SELECT run_id, first(CASE
        WHEN url IS NULL THEN 'a card lacks url'
        ELSE url || ' lacks ' || coalesce(missing_fields, 'page')
    END ORDER BY page_no, pos) AS failure
    FROM extract_links LEFT JOIN latest_records USING (run_id, url)
    WHERE fetch_id IS NULL OR missing_fields IS NOT NULL
    GROUP BY run_id
),
records AS (
    SELECT run_id, count(*) AS n, count(DISTINCT upc[:25]) AS n_codes, nullif(concat_ws(',',
        if(max(len(rtrim(upc, ' '))) > 25, 'upc', NULL),
        if(max(len(rtrim(item_type, ' '))) > 25, 'item_type', NULL),
        if(max(len(rtrim(category, ' '))) > 50, 'category', NULL)
    ), '') AS overlong
    FROM crawl_catalog
    GROUP BY run_id
)
SELECT run_id, CASE
    WHEN failure IS NOT NULL THEN 'failed'
    WHEN n IS NULL THEN 'empty'
    WHEN overlong IS NOT NULL THEN 'bad_value'
    WHEN n_codes < n THEN 'repeated_key'
    ELSE 'accepted'
END AS outcome, coalesce(n, 0) AS n_records, coalesce(failure, overlong) AS detail
FROM crawl_runs LEFT JOIN failures USING (run_id) LEFT JOIN records USING (run_id)
