SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month, count(*) AS staged_orders,
       coalesce(sum(loaded), 0)::BIGINT AS loaded_orders, coalesce(sum(listed), 0)::BIGINT AS staged_quantity,
       coalesce(sum(kept), 0)::BIGINT AS loaded_quantity,
       coalesce(sum(kept) FILTER (loaded IS NULL), 0)::BIGINT AS stranded_quantity
FROM order_records
LEFT JOIN (SELECT src_row, count(*) AS loaded FROM sales_orders GROUP BY 1) USING (src_row)
LEFT JOIN (SELECT src_row, sum(quantity) AS listed FROM entries GROUP BY 1) USING (src_row)
LEFT JOIN (SELECT src_row, sum(quantity) AS kept FROM order_lines GROUP BY 1) USING (src_row)
WHERE feed_id IS NULL GROUP BY 1
