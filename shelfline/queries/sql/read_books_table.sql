-- Every book, unchanged.
SELECT * FROM books
