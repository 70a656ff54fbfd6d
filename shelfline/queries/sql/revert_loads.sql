-- The books that differ if the batches of the week from 2 May 2022 are left out.
-- uses: load_batches, accepted_rows
WITH staying AS (
    SELECT *, (loaded_at, batch_id) AS place FROM accepted_rows
    WHERE loaded_at < TIMESTAMP '2022-05-02' OR loaded_at >= TIMESTAMP '2022-05-09'
),
writes AS (
    SELECT *, loaded_at AS created, loaded_at AS updated FROM staying
    UNION ALL BY NAME
    SELECT *, (TIMESTAMP '-infinity', 0::BIGINT) AS place FROM books
),
rebuilt AS (
    SELECT
        upc,
        last(item_type ORDER BY place) FILTER (list_contains(carried, 'item_type') IS NOT false)
            AS item_type,
        last(category ORDER BY place) FILTER (list_contains(carried, 'category') IS NOT false)
            AS category,
        last(rate ORDER BY place) FILTER (list_contains(carried, 'rate') IS NOT false)
            AS rate,
        last(price ORDER BY place) FILTER (list_contains(carried, 'price') IS NOT false)
            AS price,
        last(price_excl_tax ORDER BY place) FILTER (list_contains(carried, 'price_excl_tax') IS NOT false)
            AS price_excl_tax,
        last(price_incl_tax ORDER BY place) FILTER (list_contains(carried, 'price_incl_tax') IS NOT false)
            AS price_incl_tax,
        last(tax ORDER BY place) FILTER (list_contains(carried, 'tax') IS NOT false)
            AS tax,
        last(stock ORDER BY place) FILTER (list_contains(carried, 'stock') IS NOT false)
            AS stock,
        last(reviews ORDER BY place) FILTER (list_contains(carried, 'reviews') IS NOT false)
            AS reviews,
        first(created ORDER BY place) AS created,
        first(updated ORDER BY place) AS updated
    FROM writes
    GROUP BY upc
)
SELECT *, 'deleted' AS change_kind FROM load_batches ANTI JOIN rebuilt USING (upc)
UNION ALL
SELECT *, 'corrected' FROM (FROM rebuilt EXCEPT FROM load_batches)
