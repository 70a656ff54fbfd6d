-- A chained like-for-like price index per category and week.
WITH weekly AS (
    SELECT upc, category, price, date_trunc('week', scraped_at)::DATE AS week_start
    FROM batch_rows
    WHERE upc IS NOT NULL AND price > 0 AND isfinite(try_cast(price AS FLOAT))
    QUALIFY row_number() OVER (
        PARTITION BY upc, week_start ORDER BY scraped_at DESC, row_id DESC
    ) = 1
),
ratios AS (
    SELECT b.category, b.week_start, count(*) AS n_pairs, geomean(b.price / a.price) AS price_ratio
    FROM weekly AS a JOIN weekly AS b ON a.upc = b.upc AND b.week_start = a.week_start + 7
    GROUP BY ALL
)
SELECT *, 100 * product(price_ratio) OVER (PARTITION BY category ORDER BY week_start) AS price_index
FROM ratios
