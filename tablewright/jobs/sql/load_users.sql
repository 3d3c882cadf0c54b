SELECT user_id, role_id, full_name, login, password, src_row FROM users
