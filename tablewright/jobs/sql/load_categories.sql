SELECT id AS category_id, name AS category_name FROM members WHERE lookup_name = 'categories'
