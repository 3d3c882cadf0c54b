WITH counts (table_name, input_count, giving_rows) AS (
    SELECT 'pickup_points', count(*), count(*) FROM stg_points
    UNION ALL SELECT 'users', count(*), (SELECT count(*) FROM users) FROM stg_users
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM products) FROM stg_products
    UNION ALL SELECT 'sales_orders', count(*), (SELECT count(DISTINCT src_row) FROM sales_orders) FROM stg_orders
    UNION ALL SELECT 'order_lines', count(src_row), (SELECT count(*) FROM order_lines) FROM entries
)
SELECT table_name, input_count, input_count - giving_rows AS rejected_count, row_count - giving_rows AS extra_count,
       row_count AS loaded_count
FROM counts JOIN table_summary USING (table_name)
