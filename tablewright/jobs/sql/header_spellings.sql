SELECT sheet, raw_name, column_name, count(DISTINCT file_name) AS file_count FROM header_fields GROUP BY ALL
