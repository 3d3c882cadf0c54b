SELECT table_name, column_name, count(src_row) AS row_count, count(src_row) - count(value) AS null_count,
       count(*) FILTER (trimmed = '') AS blank_count, count(*) FILTER (trimmed NOT IN ('', value)) AS padded_count,
       count(DISTINCT lower(trimmed)) AS distinct_count, max(alike) AS top_count,
       max(length(trimmed))::INTEGER AS max_length
FROM (SELECT *, trim(value, ' ') AS trimmed,
             count(value) OVER (PARTITION BY table_name, column_name, lower(trimmed)) AS alike
      FROM cells)
GROUP BY 1, 2
