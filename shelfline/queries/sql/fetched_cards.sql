-- Every card of every good listing fetch of a known run.
-- uses: good_listings
SELECT
    run_id, started_at, fetch_id, fetched_at, page_no,
    (card_no - 1)::INTEGER AS pos,
    base_url || card.regexp_extract('(?i)<a(\s[^>]*)?>')
        .regexp_extract_all('(?i)\shref="([^"]*)"', 1)[1].replace('&amp;', '&') AS url,
    try_cast(
        card.regexp_extract('<(?i:p class)="price_color">£([^<]*)', 1)
            .regexp_extract('^\s*(-?\d+(\.\d+)?)\s*$', 1) AS FLOAT
    ) AS card_price,
    list_position(
        ['one', 'two', 'three', 'four', 'five'],
        lower(trim(regexp_extract(card, '(?i:class)="star-rating ([^"]*)"', 1)))
    )::INTEGER AS card_rate
FROM good_listings JOIN crawl_runs USING (run_id), unnest(regexp_extract_all(
    page, '(?s)<(?i:li class)="col-xs-6 col-sm-4 col-md-3 col-lg-3">(.*?)</(?i:li)>', 1
)) WITH ORDINALITY AS c(card, card_no)
