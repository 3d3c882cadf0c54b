SELECT src_row, pair_no, order_id, article, quantity FROM entries SEMI JOIN merged_products USING (article_key)
WHERE feed_id IS NULL AND order_id IS NOT NULL AND quantity IS NOT NULL
