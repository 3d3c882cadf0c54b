SELECT id AS supplier_id, name AS supplier_name FROM members WHERE lookup_name = 'suppliers'
