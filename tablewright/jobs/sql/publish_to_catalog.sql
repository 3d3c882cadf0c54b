WITH counted AS (
    SELECT 'roles' AS table_name, ['role_id bigint', 'role_name string'] AS columns, [count(*), count(*)] AS filled FROM roles
    UNION ALL
    SELECT lookup_name, [stem || '_id bigint', stem || '_name string'], [count(name_key), count(name_key)]
    FROM (VALUES ('order_statuses', 'status'), ('categories', 'category'), ('manufacturers', 'manufacturer'),
                 ('suppliers', 'supplier')) stems (lookup_name, stem)
    LEFT JOIN merged_members USING (lookup_name) GROUP BY 1, stem
    UNION ALL
    SELECT 'pickup_points', ['pickup_point_id bigint', 'postal_code string', 'city string', 'street string', 'house string'],
           [count(*), count(postal_code), count(city), count(street), count(house)] FROM pickup_points
    UNION ALL
    SELECT 'users', ['user_id bigint', 'role_id bigint', 'full_name string', 'login string', 'password string'],
           [count(*), count(*), count(full_name), count(login), count(password)] FROM all_users
    UNION ALL
    SELECT 'products',
           ['article string', 'title string', 'unit string', 'price decimal(18,2)', 'category_id bigint',
            'manufacturer_id bigint', 'supplier_id bigint', 'current_discount int', 'quantity_in_stock int',
            'description string', 'photo string'],
           [count(*), count(title), count(unit), count(price), count(*), count(*), count(*), count(current_discount),
            count(quantity_in_stock), count(description), count(photo)] FROM merged_products
    UNION ALL
    SELECT 'sales_orders',
           ['order_id bigint', 'order_date date', 'delivery_date date', 'pickup_point_id bigint', 'user_id bigint',
            'receive_code int', 'status_id bigint'],
           [count(*), count(order_date), count(delivery_date), count(pickup_point_id), count(user_id),
            count(receive_code), count(*)] FROM merged_orders
    UNION ALL
    SELECT 'order_lines', ['order_id bigint', 'article string', 'quantity int'], [count(*), count(*), count(*)]
    FROM refreshed_lines
)
SELECT table_name, split_part(unnest(columns), ' ', 1) AS column_name, generate_subscripts(columns, 1)::INTEGER AS column_no,
       split_part(unnest(columns), ' ', 2) AS data_type, table_summary.row_count AS first_rows, filled[1] AS row_count,
       unnest(filled) AS value_count
FROM counted JOIN table_summary USING (table_name)
