SELECT src_row, row_number() OVER (ORDER BY src_row) AS position FROM stg_orders
