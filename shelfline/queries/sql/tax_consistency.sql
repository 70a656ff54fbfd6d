-- The books whose amounts are incomplete or don't add up.
WITH gaps AS (
    SELECT upc, price_incl_tax::DOUBLE - price_excl_tax::DOUBLE - tax::DOUBLE AS gap
    FROM books
    WHERE isfinite(price_incl_tax) AND isfinite(price_excl_tax) AND isfinite(tax)
)
SELECT upc, 'mismatch' AS problem, gap FROM gaps WHERE abs(gap) > 0.005
UNION ALL
SELECT upc, 'incomplete', NULL FROM books ANTI JOIN gaps USING (upc)
