SELECT src_row, order_no, order_id FROM order_records WHERE feed_id IS NULL
