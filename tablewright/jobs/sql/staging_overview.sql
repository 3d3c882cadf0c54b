SELECT table_name, count(DISTINCT src_row) AS row_count, min(src_row) AS first_row, max(src_row) AS last_row
FROM cells GROUP BY 1
