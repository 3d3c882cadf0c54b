SELECT src_row, pair_no, order_id, article, quantity FROM order_lines
