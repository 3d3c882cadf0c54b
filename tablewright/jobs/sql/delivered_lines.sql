-- Each data line of the delivered files, with the sheet that its file's header fits and the cells that it stages.
WITH fits AS (
    SELECT file_name, wanted.sheet, any_value(needed) AS needed
    FROM header_fields JOIN (SELECT *, count(*) OVER (PARTITION BY sheet) AS needed FROM sheet_columns) wanted USING (column_name)
    GROUP BY 1, 2 HAVING count(*) = any_value(needed) AND count(DISTINCT column_name) = any_value(needed)
), layouts AS (
    SELECT file_name, chosen.sheet, count(*) AS width,
           list({'name': wanted.staging_name, 'place': column_no}) FILTER (wanted.staging_name IS NOT NULL) AS places
    FROM (SELECT file_name, min_by(sheet, list_position(['points', 'users', 'products', 'orders'], sheet)) AS sheet
          FROM fits GROUP BY 1) chosen
    JOIN header_fields USING (file_name)
    LEFT JOIN sheet_columns wanted ON wanted.sheet = chosen.sheet AND wanted.column_name = header_fields.column_name
    GROUP BY 1, 2
), lines AS (
    SELECT file_name, line_no, sheet, len(fields) <> width AS is_ragged, NOT is_ragged OR sheet = 'points' AS is_staged,
           map_from_entries([(entry.name, if(is_ragged, NULL, nullif(fields[entry.place], ''))) FOR entry IN places]) AS cell
    FROM (SELECT * EXCLUDE (sheet), row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM file_lines)
    LEFT JOIN layouts USING (file_name)
    WHERE NOT is_header AND NOT is_blank
)
SELECT *, if(is_staged, count_if(is_staged) OVER (PARTITION BY sheet ORDER BY file_name, line_no), NULL)::BIGINT AS src_row,
       (SELECT count(DISTINCT sheet) < 4 FROM layouts) AS is_held
FROM lines
