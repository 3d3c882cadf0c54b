SELECT order_id::VARCHAR AS order_no, packed AS items, strftime(order_date, '%d.%m.%Y') AS order_date,
       strftime(delivery_date, '%d.%m.%Y') AS delivery_date, pickup_point_id::VARCHAR AS pickup_point,
       nullif(full_name, '') AS client_name, receive_code::VARCHAR AS receive_code, nullif(status_name, '') AS status
FROM unique_orders
LEFT JOIN users USING (user_id)
LEFT JOIN (SELECT order_id, string_agg(article || ', ' || quantity, ', ' ORDER BY pair_no) AS packed
           FROM facts GROUP BY 1) USING (order_id)
