SELECT order_id, min(u.user_id) AS user_id, min(u.feed_id) AS feed_id, count(*) AS client_matches
FROM unique_orders o JOIN all_users u USING (name_key)
WHERE o.user_id IS NULL AND role_id = 3 GROUP BY 1
