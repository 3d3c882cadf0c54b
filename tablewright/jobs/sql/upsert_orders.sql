SELECT order_id, order_date, delivery_date, pickup_point_id, user_id, receive_code, status_key, feed_id,
       'kept' AS action
FROM unique_orders ANTI JOIN newest_orders USING (order_id)
UNION ALL
SELECT order_id, order_date, delivery_date, pickup_point_id,
       (SELECT min(user_id) FROM all_users u WHERE role_id = 3 AND u.name_key = o.name_key),
       receive_code, status_key, feed_id, if(order_id IN (SELECT order_id FROM unique_orders), 'updated', 'inserted')
FROM newest_orders o
