SELECT 'sales_orders' AS table_name, pickup_point_id AS missing_id, count(*) AS row_count, min(src_row) AS first_src_row
FROM sales_orders WHERE pickup_point_id NOT BETWEEN 1 AND (SELECT count(*) FROM stg_points) GROUP BY 2
UNION ALL
SELECT 'order_lines', order_id, count(*), min(src_row) FROM order_lines ANTI JOIN sales_orders USING (order_id)
GROUP BY 2
