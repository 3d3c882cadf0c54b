SELECT *, CASE WHEN value_count = 0 THEN 'string'
               WHEN integer_count >= 0.95 * value_count THEN 'integer'
               WHEN decimal_count >= 0.95 * value_count THEN 'decimal'
               WHEN date_count >= 0.95 * value_count THEN 'date' ELSE 'string' END AS suggested_type
FROM (
    SELECT table_name, column_name, count(nullif(trim(value, ' '), '')) AS value_count,
           count(try_cast(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS integer_count,
           count(try_cast(regexp_extract(regexp_replace(value, '\p{Zs}', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
                          AS DECIMAL(18, 2))) AS decimal_count,
           count(try_strptime(trim(value), '%d.%m.%Y'))
               FILTER (regexp_full_match(value, ' *\d\d?\.\d\d?\.\d{4} *') AND value NOT LIKE '%.0000%') AS date_count
    FROM cells GROUP BY 1, 2
)
