SELECT pickup_point_id, city, count(order_id) AS order_count, count(days) AS timed_orders, avg(days) AS mean_days,
       quantile_disc(days, 0.5) AS median_days, max(days) AS max_days
FROM pickup_points
LEFT JOIN (SELECT *, if(delivery_date >= order_date, delivery_date - order_date, NULL)::INTEGER AS days
           FROM unique_orders) USING (pickup_point_id)
GROUP BY 1, 2
