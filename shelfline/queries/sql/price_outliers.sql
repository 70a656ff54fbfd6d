-- The books priced more than 1.5 interquartile ranges outside their category's quartiles.
SELECT
    upc,
    category,
    price,
    quantile_cont(price::DOUBLE, 0.25) OVER (PARTITION BY category) AS q1,
    quantile_cont(price::DOUBLE, 0.75) OVER (PARTITION BY category) AS q3,
    CASE
        WHEN price::DOUBLE < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN price::DOUBLE > q3 + 1.5 * (q3 - q1) THEN 'high'
    END AS side
FROM books
WHERE isfinite(price)
QUALIFY side IS NOT NULL
