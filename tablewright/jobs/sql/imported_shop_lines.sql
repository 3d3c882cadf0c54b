-- The standing orders of a shop with their lines.
SELECT o.order_id, user_id, points.pickup_point_id, status_name, pair_no, l.article_key, quantity,
       category_name, manufacturer_name, supplier_name
FROM unique_orders o
LEFT JOIN pickup_points points ON points.pickup_point_id = o.pickup_point_id
LEFT JOIN order_lines l ON l.src_row = o.src_row
LEFT JOIN unique_products p ON p.article_key = l.article_key
