-- The titles that each category gained per week, and its running size.
SELECT
    category,
    date_trunc('week', created)::DATE AS week_start,
    count(*) AS n_new,
    (sum(count(*)) OVER (PARTITION BY category ORDER BY week_start))::BIGINT AS n_total
FROM books
WHERE created IS NOT NULL
GROUP BY category, week_start
