WITH chosen AS (FROM order_records WHERE feed_id IS NULL AND order_id % 20 = 0)
SELECT 'stg_orders' AS table_name, src_row FROM chosen
UNION ALL SELECT 'stg_points', src_row FROM stg_points
UNION ALL SELECT 'stg_users', src_row FROM stg_users WHERE lower(trim(full_name, ' ')) IN (SELECT name_key FROM chosen)
UNION ALL SELECT 'stg_products', src_row FROM stg_products
WHERE lower(trim(article, ' ')) IN (SELECT lower(token) FROM tokens JOIN chosen USING (src_row) WHERE token_no % 2 = 1)
