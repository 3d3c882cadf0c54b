SELECT column_name, value AS text, count(*) AS cell_count,
       if(column_name = 'stock', quantity_in_stock, current_discount) AS number
FROM cells JOIN product_records USING (src_row) WHERE column_name IN ('discount', 'stock') AND value IS NOT NULL
GROUP BY ALL
