SELECT ['category_month', 'category', 'month', 'total'][grouping(category_name, order_month) + 1] AS level,
       category_name, order_month, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(net_amount), 0) AS net_amount
FROM (SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month FROM facts)
GROUP BY CUBE (category_name, order_month)
