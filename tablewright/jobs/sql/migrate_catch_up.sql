WITH offered (lookup_name, name_key) AS (
    SELECT unnest(['categories', 'manufacturers', 'suppliers']), unnest([category_key, manufacturer_key, supplier_key])
    FROM product_records
    UNION SELECT 'order_statuses', status_key FROM order_records
)
SELECT table_name, if(table_name = 'order_lines', row_count, key_count) AS rows_before,
       CASE table_name
           WHEN 'users' THEN (SELECT count(*) FROM all_users)
           WHEN 'products' THEN (SELECT count(*) FROM merged_products)
           WHEN 'sales_orders' THEN (SELECT count(DISTINCT order_id) FROM order_records WHERE reason IS NULL)
           WHEN 'order_lines' THEN (SELECT count(*) FROM refreshed_lines)
           ELSE (SELECT count(name_key) FROM offered WHERE lookup_name = table_name) END AS rows_after
FROM table_summary WHERE table_name NOT IN ('roles', 'pickup_points')
