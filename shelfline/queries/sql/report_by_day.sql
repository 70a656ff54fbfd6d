-- The report over the books as they stood at the end of each day of the load history.
-- uses: book_states
WITH days AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE
        AS report_date
    FROM batches
),
periods AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY upc ORDER BY step) AS replaced_at FROM book_states
)
SELECT
    report_date,
    rate,
    avg(price::DOUBLE) AS avg_price,
    (sum(count(*) FILTER (stock <= 2)) OVER (PARTITION BY report_date))::BIGINT AS qnt_books,
    max(max(created) FILTER (stock <= 2)) OVER (PARTITION BY report_date) AS stock_date
FROM days JOIN periods
    ON coalesce(loaded_at::DATE, '-infinity') <= report_date
    AND report_date < coalesce(replaced_at::DATE, 'infinity')
GROUP BY report_date, rate
