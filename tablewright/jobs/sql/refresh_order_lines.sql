SELECT order_id, pair_no, article, quantity, feed_id FROM refreshed_lines
