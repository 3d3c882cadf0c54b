WITH sheets AS (SELECT DISTINCT sheet FROM sheet_columns)
SELECT 'stg_' || sheet AS table_name, count(src_row) AS row_count
FROM sheets LEFT JOIN imported USING (sheet) GROUP BY 1
UNION ALL
SELECT 'stg_' || sheet || '_problems', count(*) FILTER (if(accepted, NOT is_blank AND len(fields) <> width, is_header))
FROM sheets LEFT JOIN (FROM file_lines JOIN file_layouts USING (file_name)) USING (sheet) GROUP BY 1
