-- Rows, nulls, distinct values and range of each field of the stored and the staged table.
WITH both_tables AS (
    SELECT 'books' AS table_name, * FROM books
    UNION ALL
    SELECT 'staged_books', * FROM staged_books
),
cells AS (
    SELECT table_name, unnest([
        ('upc', upc, len(upc)::DOUBLE),
        ('item_type', item_type, len(item_type)::DOUBLE),
        ('category', category, len(category)::DOUBLE),
        ('rate', (rate + 0)::VARCHAR, rate::DOUBLE),
        ('price', (price + 0)::VARCHAR, price::DOUBLE),
        ('price_excl_tax', (price_excl_tax + 0)::VARCHAR, price_excl_tax::DOUBLE),
        ('price_incl_tax', (price_incl_tax + 0)::VARCHAR, price_incl_tax::DOUBLE),
        ('tax', (tax + 0)::VARCHAR, tax::DOUBLE),
        ('stock', (stock + 0)::VARCHAR, stock::DOUBLE),
        ('reviews', (reviews + 0)::VARCHAR, reviews::DOUBLE)
    ]) AS cell
    FROM both_tables
)
SELECT
    table_name,
    cell[1] AS column_name,
    count(*) AS n_rows,
    count(*) - count(cell[2]) AS n_null,
    count(DISTINCT cell[2]) AS n_distinct,
    min(cell[3]) FILTER (isfinite(cell[3])) AS min_value,
    max(cell[3]) FILTER (isfinite(cell[3])) AS max_value
FROM cells
GROUP BY ALL
