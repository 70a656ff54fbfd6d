-- Price and stock figures by category and rating, by each alone, and in total.
SELECT
    ['category_rate', 'category', 'rate', 'total'][grouping(category, rate) + 1] AS grain,
    category,
    rate,
    count(*) AS n_titles,
    avg(price::DOUBLE) AS avg_price,
    count(*) FILTER (stock <= 2) AS n_low_stock,
    sum(stock)::BIGINT AS n_copies
FROM books
GROUP BY CUBE (category, rate)
HAVING n_titles > 0
