SELECT src_row, category, manufacturer, supplier FROM stg_products
WHERE category IS NOT NULL AND manufacturer IS NOT NULL AND supplier IS NOT NULL
