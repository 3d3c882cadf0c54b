WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS size
    FROM (SELECT table_name, column_name, lower(trim(value, ' ')) AS value FROM cells WHERE column_name <> 'items'
          UNION
          SELECT 'stg_orders', 'items', lower(trim(raw_token, ' ')) FROM tokens
          WHERE feed_id IS NULL AND token_no % 2 = 1)
    WHERE value <> ''
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
       p.column_name AS parent_column, c.size AS child_values, p.size AS parent_values, count(*) AS shared_values
FROM sets c JOIN sets p ON c.value = p.value AND c.table_name <> p.table_name
GROUP BY 1, 2, 3, 4, 5, 6 HAVING 2 * count(*) >= c.size
