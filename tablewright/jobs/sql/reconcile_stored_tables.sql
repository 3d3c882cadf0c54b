WITH changes (table_name, key_value, is_new, changed_columns) AS (
    SELECT lookup_name, name_key, true, '' FROM merged_members ANTI JOIN members USING (lookup_name, name_key)
    UNION ALL SELECT 'users', user_id::VARCHAR, true, '' FROM all_users WHERE feed_id IS NOT NULL
    UNION ALL
    SELECT 'products', article_key, old.src_row IS NULL, concat_ws(',',
        if(old.title IS DISTINCT FROM new.title, 'title', NULL),
        if(old.unit IS DISTINCT FROM new.unit, 'unit', NULL),
        if(old.price IS DISTINCT FROM new.price, 'price', NULL),
        if(old.category_key <> new.category_key, 'category_id', NULL),
        if(old.manufacturer_key <> new.manufacturer_key, 'manufacturer_id', NULL),
        if(old.supplier_key <> new.supplier_key, 'supplier_id', NULL),
        if(old.current_discount IS DISTINCT FROM new.current_discount, 'current_discount', NULL),
        if(old.quantity_in_stock IS DISTINCT FROM new.quantity_in_stock, 'quantity_in_stock', NULL),
        if(old.description IS DISTINCT FROM new.description, 'description', NULL),
        if(old.photo IS DISTINCT FROM new.photo, 'photo', NULL))
    FROM merged_products new LEFT JOIN unique_products old USING (article_key)
    UNION ALL
    SELECT 'sales_orders', order_id::VARCHAR, old.src_row IS NULL, concat_ws(',',
        if(old.order_date IS DISTINCT FROM new.order_date, 'order_date', NULL),
        if(old.delivery_date IS DISTINCT FROM new.delivery_date, 'delivery_date', NULL),
        if(old.pickup_point_id IS DISTINCT FROM new.pickup_point_id, 'pickup_point_id', NULL),
        if(old.user_id IS DISTINCT FROM new.user_id, 'user_id', NULL),
        if(old.receive_code IS DISTINCT FROM new.receive_code, 'receive_code', NULL),
        if(old.status_key <> new.status_key, 'status_id', NULL))
    FROM merged_orders new LEFT JOIN unique_orders old USING (order_id)
)
SELECT table_name, key_value, if(is_new, 'unexpected', 'changed') AS difference,
       if(is_new, NULL, changed_columns) AS changed_columns
FROM changes WHERE is_new OR changed_columns <> ''
UNION ALL
SELECT 'order_lines', order_id::VARCHAR,
       CASE WHEN old.bag IS NULL THEN 'unexpected' WHEN new.bag IS NULL THEN 'missing' ELSE 'changed' END, NULL
FROM (SELECT order_id, list_sort(list((article_key, quantity))) AS bag FROM order_lines GROUP BY 1) old
FULL JOIN (SELECT order_id, list_sort(list((article_key, quantity))) AS bag FROM refreshed_lines GROUP BY 1) new
USING (order_id) WHERE old.bag IS DISTINCT FROM new.bag
