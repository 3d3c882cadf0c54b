SELECT src_row, id AS status_id
FROM order_records JOIN members m ON lookup_name = 'order_statuses' AND m.name_key = status_key WHERE feed_id IS NULL
