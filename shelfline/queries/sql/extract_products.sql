-- The ten fields of each good product fetch.
-- uses: attribute_tables
SELECT
    fetch_id,
    lower(cells[1]) AS upc,
    lower(cells[2]) AS item_type,
    page.regexp_extract('(?s)<(?i:ul class)="(?:[^"]* )?breadcrumb(?: [^"]*)?">(.*?)</(?i:ul)>', 1)
        .regexp_extract_all('(?s)/books/(.*?)_', 1)[1].replace('&amp;', '&').lower() AS category,
    list_position(
        ['one', 'two', 'three', 'four', 'five'],
        lower(trim(regexp_extract(page, '(?i:class)="star-rating ([^"]*)"', 1)))
    )::INTEGER AS rate,
    try_cast(
        page.regexp_extract('<(?i:p class)="price_color">£([^<]*)', 1)
            .regexp_extract('^\s*(-?\d+(\.\d+)?)\s*$', 1) AS FLOAT
    ) AS price,
    amounts[3] AS price_excl_tax,
    amounts[4] AS price_incl_tax,
    amounts[5] AS tax,
    try_cast(regexp_extract(cells[6], 'stock \(\s*(-?\d+)\s* available\)$', 1) AS INTEGER) AS stock,
    try_cast(regexp_extract(cells[7], '^\s*(-?\d+)\s*$', 1) AS INTEGER) AS reviews
FROM (
    SELECT
        *,
        [
            cell.replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
            FOR cell IN regexp_extract_all(attributes, '(?is)<td[^>]*>(.*?)</td>', 1)
        ] AS cells,
        [
            try_cast(regexp_extract(written, '^£\s*(-?\d+(\.\d+)?)\s*$', 1) AS FLOAT)
            FOR written IN cells
        ] AS amounts
    FROM attribute_tables
)
