SELECT order_id, src_row, feed_id, order_date FROM order_records WHERE reason IS NULL
