-- Every url that a run's listing leads to, with the fewest steps to it.
-- uses: good_products, extract_links
WITH RECURSIVE latest AS (
    SELECT run_id, url, page FROM good_products
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
related AS MATERIALIZED (
    SELECT run_id, url, card.regexp_extract('(?i)<a(\s[^>]*)?>')
        .regexp_extract_all('(?i)\shref="([^"]*)"', 1)[1].replace('&amp;', '&') AS target
    FROM latest, unnest(regexp_extract_all(
        page, '(?s)<(?i:li class)="col-xs-6 col-sm-4 col-md-3 col-lg-3">(.*?)</(?i:li)>', 1
    )) AS c(card)
),
reached(run_id, url, depth) USING KEY (run_id, url) AS (
    SELECT DISTINCT run_id, url, 0 FROM extract_links WHERE url IS NOT NULL
    UNION ALL
    SELECT DISTINCT run_id, target, depth + 1
    FROM reached JOIN related USING (run_id, url)
    WHERE target IS NOT NULL AND NOT EXISTS (
        FROM recurring.reached AS known WHERE known.run_id = related.run_id AND known.url = target
    )
)
SELECT run_id, url, depth, page IS NOT NULL AS has_page
FROM reached LEFT JOIN latest USING (run_id, url)
