-- How many titles are low on stock, and when the newest of them was inserted.
-- uses: low_stock_titles
SELECT count(*) AS qnt_books, max(created) AS stock_date FROM low_stock_titles
