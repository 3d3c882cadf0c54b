WITH held (table_name, column_name, id, is_known) AS (
    SELECT 'users', 'role_id', role_id, true FROM users
    UNION ALL SELECT 'products', unnest(['category_id', 'manufacturer_id', 'supplier_id']), 1, true FROM products
    UNION ALL
    SELECT 'sales_orders', unnest(['status_id', 'user_id', 'pickup_point_id']),
           unnest([status_id, user_id, pickup_point_id]),
           unnest([true, true, pickup_point_id BETWEEN 1 AND (SELECT count(*) FROM stg_points)])
    FROM sales_orders
    UNION ALL
    SELECT 'order_lines', unnest(['article', 'order_id']), 1,
           unnest([true, order_id IN (SELECT order_id FROM sales_orders)])
    FROM order_lines
),
declared (table_name, column_name, parent_table) AS (
    VALUES ('users', 'role_id', 'roles'), ('products', 'category_id', 'categories'),
           ('products', 'manufacturer_id', 'manufacturers'), ('products', 'supplier_id', 'suppliers'),
           ('sales_orders', 'status_id', 'order_statuses'), ('sales_orders', 'user_id', 'users'),
           ('sales_orders', 'pickup_point_id', 'pickup_points'), ('order_lines', 'order_id', 'sales_orders'),
           ('order_lines', 'article', 'products')
)
SELECT table_name, column_name, parent_table, count(id) AS referring_rows,
       count(id) FILTER (NOT is_known) AS broken_rows
FROM declared LEFT JOIN held USING (table_name, column_name) GROUP BY ALL
