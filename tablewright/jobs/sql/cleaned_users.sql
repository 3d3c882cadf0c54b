SELECT src_row, role_id, full_name, login FROM users
