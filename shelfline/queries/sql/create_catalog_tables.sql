-- The declared columns of books, and how many rows have each.
SELECT * FROM (VALUES
    ('upc', 0, 'string', 25, true),
    ('item_type', 1, 'string', 25, false),
    ('category', 2, 'string', 50, false),
    ('rate', 3, 'int', NULL, false),
    ('price', 4, 'float', NULL, false),
    ('price_excl_tax', 5, 'float', NULL, false),
    ('price_incl_tax', 6, 'float', NULL, false),
    ('tax', 7, 'float', NULL, false),
    ('stock', 8, 'int', NULL, false),
    ('reviews', 9, 'int', NULL, false),
    ('created', 10, 'timestamp_ntz', NULL, false),
    ('updated', 11, 'timestamp_ntz', NULL, false)
) AS declared(column_name, pos, data_type, max_length, is_key)
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM books) ON COLUMNS(*) INTO NAME column_name VALUE n_filled
) USING (column_name)
