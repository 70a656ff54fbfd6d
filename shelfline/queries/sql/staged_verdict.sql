-- Whether the staged batch is accepted, or else its first problem.
WITH checked AS (
    SELECT
        if(len(rtrim(upc, ' ')) <= 25, upc[:25], NULL) AS code,
        concat_ws(',',
            if(len(rtrim(upc, ' ')) > 25, 'upc', NULL),
            if(len(rtrim(item_type, ' ')) > 25, 'item_type', NULL),
            if(len(rtrim(category, ' ')) > 50, 'category', NULL),
            if(NOT isfinite(price), 'price', NULL),
            if(NOT isfinite(price_excl_tax), 'price_excl_tax', NULL),
            if(NOT isfinite(price_incl_tax), 'price_incl_tax', NULL),
            if(NOT isfinite(tax), 'tax', NULL)
        ) AS bad_columns
    FROM staged_books
),
problems AS (
    SELECT 'bad ' || bad_columns AS problem, code FROM checked WHERE bad_columns != ''
    UNION ALL
    SELECT 'repeated_key', code FROM checked WHERE bad_columns = '' GROUP BY code HAVING count(*) > 1
)
SELECT coalesce(
    first(
        'rejected: ' || problem || coalesce(' at upc "' || code || '"', '')
        ORDER BY problem, code NULLS FIRST
    ),
    'accepted'
) AS verdict
FROM problems
