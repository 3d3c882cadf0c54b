WITH checked AS (
    SELECT 'stg_products' AS table_name, src_row, unnest(['price', 'discount', 'stock']) AS column_name,
           unnest([s.price, s.discount, s.stock]) AS raw_value, unnest(['decimal', 'int', 'int']) AS expected_type,
           unnest([r.price IS NULL, current_discount IS NULL, quantity_in_stock IS NULL]) AS is_lost
    FROM stg_products s JOIN product_records r USING (src_row)
    UNION ALL
    SELECT 'stg_orders', src_row, unnest(['order_no', 'order_date', 'delivery_date', 'pickup_point', 'receive_code']),
           unnest([s.order_no, s.order_date, s.delivery_date, s.pickup_point, s.receive_code]),
           unnest(['bigint', 'date', 'date', 'bigint', 'int']),
           unnest([order_id IS NULL, r.order_date IS NULL, r.delivery_date IS NULL, pickup_point_id IS NULL,
                   r.receive_code IS NULL])
    FROM stg_orders s JOIN order_records r USING (src_row)
)
SELECT * EXCLUDE (is_lost) FROM checked WHERE is_lost AND raw_value IS NOT NULL
