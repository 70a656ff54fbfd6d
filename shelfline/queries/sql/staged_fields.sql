-- The ten fields of every staged row.
SELECT * EXCLUDE (created, updated) FROM staged_books
