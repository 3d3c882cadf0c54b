SELECT v.lookup_name, spelling, name AS member_name, count(*) AS row_count, m.row_count AS member_rows
FROM lookup_values v JOIN members m ON m.lookup_name = v.lookup_name AND name_key = lower(spelling)
GROUP BY 1, 2, 3, 5 QUALIFY count(*) OVER (PARTITION BY v.lookup_name, name) > 1
