-- One record per link of each run that passes.
-- uses: extract_links, latest_records, crawl_coverage
SELECT
    run_id, page_no, pos, url,
    upc, item_type, category, rate, price, price_excl_tax, price_incl_tax, tax, stock, reviews
FROM extract_links JOIN latest_records USING (run_id, url) JOIN crawl_coverage USING (run_id)
WHERE passed
