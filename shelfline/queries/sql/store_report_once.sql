-- The report before and after the staged batch is upserted.
-- uses: catalog_report, upsert
SELECT 'keep' AS write_mode, * FROM catalog_report
UNION ALL
SELECT
    'overwrite',
    rate,
    avg(price::DOUBLE) AS avg_price,
    (sum(count(*) FILTER (stock <= 2)) OVER ())::BIGINT AS qnt_books,
    max(max(created) FILTER (stock <= 2)) OVER () AS stock_date
FROM upsert
GROUP BY rate
