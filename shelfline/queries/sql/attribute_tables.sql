-- The markup of each good product fetch's first attribute table; empty if it has none.
-- uses: good_products
SELECT
    *,
    regexp_extract(page, '(?s)<(?i:table class)="table table-striped">(.*?)</(?i:table)>', 1)
        AS attributes
FROM good_products
