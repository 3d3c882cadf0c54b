SELECT table_name, column_name, unicode(symbol) AS code_point, count(DISTINCT src_row) AS cell_count,
       count(*) AS occurrences,
       count(DISTINCT src_row) FILTER (symbol IN (left(trim(value, ' '), 1), right(trim(value, ' '), 1))) AS edge_count,
       min(src_row) AS first_src_row
FROM (SELECT *, unnest(regexp_extract_all(replace(value, ' ', ''), '[\p{Cc}\p{Cf}\p{Z}]')) AS symbol FROM cells)
GROUP BY 1, 2, 3
