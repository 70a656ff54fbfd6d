-- What the stock of each kind of item is worth.
SELECT
    item_type,
    count(*) AS n_titles,
    sum(stock)::BIGINT AS n_copies,
    sum(price::DOUBLE * stock) AS stock_value
FROM books
GROUP BY item_type
