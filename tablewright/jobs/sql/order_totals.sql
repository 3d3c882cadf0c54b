SELECT o.order_id, full_name AS client_name,
       if(coalesce(postal_code, p.city, street, house) IS NULL, NULL,
          concat_ws(', ', postal_code, p.city, street, house)) AS pickup_address,
       count(pair_no) AS line_count, count(pair_no) - count(price) AS unpriced_lines,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * price::DECIMAL(38, 2)), 0) AS gross_amount, coalesce(sum(net_amount), 0) AS net_amount
FROM unique_orders o
LEFT JOIN users u ON u.user_id = o.user_id
LEFT JOIN pickup_points p USING (pickup_point_id)
LEFT JOIN facts f ON f.order_id = o.order_id
GROUP BY 1, 2, 3
