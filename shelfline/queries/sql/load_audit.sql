-- What each accepted batch did to books.
-- uses: book_states
SELECT
    batch_id,
    count(*) FILTER (is_first) AS n_inserted,
    count(*) FILTER (NOT is_first AND differs) AS n_changed,
    count(*) FILTER (NOT is_first AND NOT differs) AS n_unchanged
FROM book_states
WHERE step > 0
GROUP BY batch_id
