SELECT table_name, column_name, count(size) AS value_count, quantile_disc(size, 0.5) AS p50_length,
       quantile_disc(size, 0.9) AS p90_length, quantile_disc(size, 0.99) AS p99_length, max(size) AS max_length
FROM (SELECT *, length(trim(value, ' '))::INTEGER AS size FROM cells) GROUP BY 1, 2
