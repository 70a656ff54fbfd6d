-- The titles with at most two copies.
SELECT upc, category, rate, price, stock, created FROM books WHERE stock <= 2
