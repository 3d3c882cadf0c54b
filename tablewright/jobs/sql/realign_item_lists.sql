SELECT src_row, token_no, order_id, token AS article,
       try_cast(regexp_extract(next_token, '^[+-]?[0-9]+$') AS INTEGER) AS quantity
FROM tokens
WHERE feed_id IS NULL AND order_id IS NOT NULL AND token_no % 2 = 0 AND quantity IS NOT NULL AND token <> ''
  AND try_cast(regexp_extract(token, '^[+-]?[0-9]+$') AS INTEGER) IS NULL
  AND lower(token) IN (SELECT article_key FROM products)
