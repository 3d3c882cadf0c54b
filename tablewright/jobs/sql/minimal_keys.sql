WITH records AS (SELECT DISTINCT lower(trim(COLUMNS(* EXCLUDE (src_row)), ' ')) FROM stg_orders),
near_keys AS (
    SELECT chosen, count(*) AS distinct_count, (SELECT count(*) FROM records) AS record_count
    FROM (SELECT 255 - grouping(order_no, items, order_date, delivery_date, pickup_point, client_name, receive_code,
                                status) AS chosen
          FROM records
          GROUP BY CUBE (order_no, items, order_date, delivery_date, pickup_point, client_name, receive_code, status))
    WHERE chosen > 0 GROUP BY 1 HAVING count(*) >= 0.98 * (SELECT count(*) FROM records)
)
SELECT array_to_string(
           list_where(['order_no', 'items', 'order_date', 'delivery_date', 'pickup_point', 'client_name',
                       'receive_code', 'status'], list_transform(range(8), lambda i: (chosen >> (7 - i)) % 2 = 1)),
           ',') AS key_columns,
       bit_count(chosen)::INTEGER AS key_size, distinct_count, record_count
FROM near_keys k
WHERE NOT EXISTS (FROM near_keys part WHERE part.chosen <> k.chosen AND part.chosen & k.chosen = part.chosen)
