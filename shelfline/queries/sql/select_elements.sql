-- Every list item of every web page, with its text and first link.
SELECT
    page_id,
    (element_no - 1)::INTEGER AS pos,
    element.regexp_replace('<[^>]*>', '', 'g').replace('&quot;', '"')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS inner_text,
    element.regexp_extract('(?i)<a(\s[^>]*)?>')
        .regexp_extract_all('(?i)\shref="([^"]*)"', 1)[1]
        .replace('&quot;', '"').replace('&amp;', '&')
        AS href
FROM pages, unnest(
    regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g')
        .regexp_extract_all('(?is)<li(?:\s[^>]*)?>(.*?)</li>', 1)
) WITH ORDINALITY AS e(element, element_no)
