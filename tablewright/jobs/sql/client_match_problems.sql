SELECT name_key,
       CASE WHEN client_count > 1 THEN 'ambiguous'
            WHEN name_key IN (SELECT name_key FROM users) THEN 'staff_only'
            WHEN name_key IN (SELECT lower(trim(full_name, ' ')) FROM stg_users) THEN 'dropped_user'
            ELSE 'unknown' END AS problem,
       client_count, order_rows
FROM (SELECT name_key, count(user_id) AS client_count, order_rows
      FROM (SELECT name_key, count(*) AS order_rows FROM order_records WHERE feed_id IS NULL GROUP BY 1)
      LEFT JOIN (FROM users WHERE role_id = 3) USING (name_key) GROUP BY ALL)
WHERE name_key IS NOT NULL AND client_count <> 1
