-- Every cell of each attribute table, with the header of its table row.
-- uses: attribute_tables
SELECT
    fetch_id,
    (row_number() OVER (PARTITION BY fetch_id ORDER BY line_no, cell_no) - 1)::INTEGER AS pos,
    regexp_extract_all(line, '(?is)<th[^>]*>(.*?)</th>', 1)[1].replace('&amp;', '&') AS header_text,
    cell.regexp_replace('<[^>]*>', '', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS cell_text
FROM
    attribute_tables,
    unnest(regexp_split_to_array(attributes, '(?i)<tr[^>]*>')) WITH ORDINALITY AS l(line, line_no),
    unnest(regexp_extract_all(line, '(?is)<td[^>]*>(.*?)</td>', 1))
        WITH ORDINALITY AS c(cell, cell_no)
