SELECT o.src_row, order_id, order_date, status_name, user_id, login AS client_login, city AS pickup_city,
       coalesce(lines, 0) AS line_count, coalesce(quantity, 0)::BIGINT AS total_quantity
FROM sales_orders o
LEFT JOIN users USING (user_id)
LEFT JOIN pickup_points USING (pickup_point_id)
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(quantity) AS quantity FROM order_lines GROUP BY 1) USING (order_id)
