SELECT src_row, c.id AS category_id, m.id AS manufacturer_id, s.id AS supplier_id
FROM product_records
JOIN members c ON c.lookup_name = 'categories' AND c.name_key = category_key
JOIN members m ON m.lookup_name = 'manufacturers' AND m.name_key = manufacturer_key
JOIN members s ON s.lookup_name = 'suppliers' AND s.name_key = supplier_key
WHERE feed_id IS NULL
