"""DuckDB SQL reference implementations of the two similarity queries, used by the tests.

The statements compare all pairs. They are written to be obviously correct, not to scale.
"""

_COMPONENTS_SQL = """
    reachable(id, other) AS (
        SELECT id, id FROM items
        UNION
        SELECT r.id, l.other FROM reachable AS r JOIN links AS l ON l.id = r.other
    ),
    components AS (
        SELECT
            id,
            min(other) AS component_id,
            (SELECT count(*) FROM links WHERE links.id = reachable.id) AS n_links
        FROM reachable
        GROUP BY id
    )
"""

SIMILAR_DOCUMENTS_SQL = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
        )) AS shingle
        FROM worded
        WHERE len(words) > 0
    ),
    items AS (
        SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id
    ),
    entries AS (SELECT * FROM shingles JOIN items USING (id)),
    links AS (
        SELECT a.id, b.id AS other
        FROM entries AS a JOIN entries AS b ON a.shingle = b.shingle AND a.id != b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    {_COMPONENTS_SQL}
    SELECT id AS doc_id, size AS n_shingles, component_id, n_links
    FROM items JOIN components USING (id)
"""

SIMILAR_EMBEDDINGS_SQL = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
    comparable AS MATERIALIZED (
        SELECT * FROM items
        WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
            AND len(list_filter(v, lambda x: x != 0)) > 0
    ),
    links AS (
        SELECT a.id, b.id AS other
        FROM comparable AS a JOIN comparable AS b ON a.label = b.label AND len(a.v) = len(b.v)
        WHERE a.id != b.id AND list_cosine_similarity(a.v, b.v) >= 0.98
    ),
    {_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""
