WITH compared AS (
    SELECT src_row, column_name, lower(trim(value, ' ')) AS value FROM cells WHERE table_name = 'stg_products'
),
combinations AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value, count(a.src_row) AS size
    FROM compared a JOIN compared b ON a.src_row IS NOT DISTINCT FROM b.src_row AND a.column_name <> b.column_name
    GROUP BY 1, 2, 3, b.value
)
SELECT determinant, dependent, count(*) FILTER (kinds > 0) AS determinant_values,
       count(*) FILTER (kinds > 1) AS conflicting_values, sum(surplus)::BIGINT AS violating_rows
FROM (SELECT determinant, dependent, count(*) FILTER (size > 0) AS kinds, sum(size) - max(size) AS surplus
      FROM combinations GROUP BY 1, 2, value)
GROUP BY 1, 2
