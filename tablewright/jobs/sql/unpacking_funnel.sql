SELECT 'lists' AS stage, count(items) AS row_count FROM stg_orders
UNION ALL SELECT 'tokens', count(src_row) FROM tokens
UNION ALL SELECT 'well_formed_pairs', count(src_row) FROM entries WHERE order_id IS NOT NULL AND quantity IS NOT NULL
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
