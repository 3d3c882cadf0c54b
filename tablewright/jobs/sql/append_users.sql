SELECT user_id, role_id, full_name, login, feed_id FROM all_users
