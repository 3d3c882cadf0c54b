SELECT 'price' AS column_name, s.price AS text, count(*) AS cell_count, r.price AS amount
FROM stg_products s JOIN product_records r USING (src_row) WHERE s.price IS NOT NULL GROUP BY ALL
