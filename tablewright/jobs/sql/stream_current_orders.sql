SELECT order_id, feed_id, exported_at, delivery_date, pickup_point_id, status_key, versions, first_exported_at
FROM newest_orders
