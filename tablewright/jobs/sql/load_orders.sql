SELECT src_row, order_id, order_date, delivery_date, pickup_point_id, user_id, receive_code, status_id, status_name
FROM sales_orders
