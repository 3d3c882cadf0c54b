WITH held (table_name, key_value, src_row) AS (
    SELECT 'users', lower(login), src_row FROM users
    UNION ALL SELECT 'products', article_key, src_row FROM products
    UNION ALL SELECT 'sales_orders', order_id::VARCHAR, src_row FROM sales_orders
    UNION ALL SELECT 'order_lines', order_id || '/' || article_key, src_row FROM order_lines
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT src_row) AS source_rows,
       min(src_row) AS first_src_row
FROM held WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
