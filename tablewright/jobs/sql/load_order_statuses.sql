SELECT id AS status_id, name AS status_name FROM members WHERE lookup_name = 'order_statuses'
