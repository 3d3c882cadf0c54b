SELECT role_id, role_name, count(user_id) AS user_count FROM roles LEFT JOIN users USING (role_id) GROUP BY ALL
