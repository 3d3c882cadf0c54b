SELECT column_name, value AS text, count(*) AS cell_count,
       if(column_name = 'order_date', order_date, delivery_date) AS day
FROM cells JOIN order_records USING (src_row) WHERE column_name IN ('order_date', 'delivery_date') AND value IS NOT NULL
GROUP BY ALL
