SELECT id AS manufacturer_id, name AS manufacturer_name FROM members WHERE lookup_name = 'manufacturers'
