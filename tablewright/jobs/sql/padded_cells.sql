SELECT table_name, column_name, src_row, value, trim(value, ' ') AS trimmed FROM cells
WHERE value LIKE ' %' OR value LIKE '% '
