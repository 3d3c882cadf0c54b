SELECT src_row, article FROM products
WHERE article_key IN (SELECT lower(token) FROM tokens WHERE feed_id IS NULL AND token_no % 2 = 1)
