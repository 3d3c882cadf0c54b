SELECT role_name, count(*) AS row_count, role_id FROM stg_users LEFT JOIN users USING (src_row) GROUP BY ALL
