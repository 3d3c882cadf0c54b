SELECT table_name, if(step_no < 8, 1, 2) AS written_by_run, row_count, key_count FROM table_summary
