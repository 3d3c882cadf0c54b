SELECT o.src_row, user_id FROM stg_orders o LEFT JOIN users ON lower(trim(client_name, ' ')) = name_key AND role_id = 3
