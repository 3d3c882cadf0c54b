SELECT 'stg_users' AS table_name, src_row, if(role_name IS NULL, 'missing_role', 'unknown_role') AS reason,
       trim(login, ' ') AS natural_key
FROM stg_users ANTI JOIN users USING (src_row)
UNION ALL SELECT 'stg_products', src_row, reason, article FROM product_records
WHERE feed_id IS NULL AND reason IS NOT NULL
UNION ALL SELECT 'stg_orders', src_row, reason, trim(order_no, ' ') FROM order_records
WHERE feed_id IS NULL AND reason IS NOT NULL
