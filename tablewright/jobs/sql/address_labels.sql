SELECT src_row, postal_code || ', ' || city || ', ' || street || ', ' || house AS label
FROM order_records LEFT JOIN pickup_points USING (pickup_point_id) WHERE feed_id IS NULL
