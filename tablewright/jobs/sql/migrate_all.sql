SELECT table_name, row_count, key_count FROM table_summary
