SELECT file_name, sheet, separator, bool_or(is_header AND l.has_bom) AS has_bom, accepted, count(*) - 1 AS data_lines,
       count(*) FILTER (NOT is_header AND is_blank) AS blank_lines,
       count(*) FILTER (NOT is_header AND NOT is_blank AND len(fields) <> width) AS ragged_lines,
       count(i.src_row) AS staged_rows
FROM file_lines l JOIN file_layouts USING (file_name)
LEFT JOIN (SELECT line_id, src_row FROM imported) i USING (line_id)
GROUP BY file_name, sheet, separator, accepted
