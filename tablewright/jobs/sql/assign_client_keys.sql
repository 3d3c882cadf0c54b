SELECT src_row, if(first_row IS NULL, NULL, dense_rank() OVER (ORDER BY first_row NULLS LAST)) AS client_key
FROM (SELECT src_row, if(name_key IS NULL, NULL, min(src_row) OVER (PARTITION BY name_key)) AS first_row
      FROM order_records WHERE feed_id IS NULL)
