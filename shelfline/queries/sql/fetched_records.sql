-- Each good product fetch with its ten fields and the names of the null ones.
-- uses: good_products, extract_products
SELECT
    * EXCLUDE (page),
    nullif(concat_ws(',',
        if(upc IS NULL, 'upc', NULL),
        if(item_type IS NULL, 'item_type', NULL),
        if(category IS NULL, 'category', NULL),
        if(rate IS NULL, 'rate', NULL),
        if(price IS NULL, 'price', NULL),
        if(price_excl_tax IS NULL, 'price_excl_tax', NULL),
        if(price_incl_tax IS NULL, 'price_incl_tax', NULL),
        if(tax IS NULL, 'tax', NULL),
        if(stock IS NULL, 'stock', NULL),
        if(reviews IS NULL, 'reviews', NULL)
    ), '') AS missing_fields
FROM good_products JOIN extract_products USING (fetch_id)
