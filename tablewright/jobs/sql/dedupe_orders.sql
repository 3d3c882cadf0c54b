SELECT order_id, src_row, order_date, delivery_date, pickup_point_id, user_id, receive_code, status_name, copies,
       client_matches
FROM unique_orders
