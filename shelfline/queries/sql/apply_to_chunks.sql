-- The size and the SHA-256 digest of every product page.
SELECT fetch_id, strlen(html) AS n_bytes, sha256(html) AS digest FROM product_pages
