-- The scraped texts that are too long, not counting trailing spaces.
SELECT
    row_id,
    column_name,
    batch_id,
    len(rtrim(written, ' '))::INTEGER AS text_length,
    if(column_name = 'category', 50, 25) AS max_length
FROM (UNPIVOT batch_rows ON upc, item_type, category INTO NAME column_name VALUE written)
WHERE text_length > max_length
