SELECT 'quantity' AS column_name, quantity_text AS text, count(*) AS cell_count, quantity AS number FROM entries
WHERE feed_id IS NULL AND quantity_text IS NOT NULL GROUP BY ALL
