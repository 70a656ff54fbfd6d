-- Each good fetch in listing_pages once, with `page`: its visible markup in one spelling.
SELECT DISTINCT
    * EXCLUDE (html),
    html
        .regexp_replace('(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g')
        .regexp_replace('=''([^'']*)''', '="\1"', 'g')
        .replace('&pound;', '£').replace('&#163;', '£').replace('&eacute;', 'é')
        .replace('&#39;', '''') AS page
FROM listing_pages
WHERE http_status = 200 AND html IS NOT NULL
