SELECT feed_id, pair_no, order_id, exported_at, article, quantity
FROM entries SEMI JOIN products USING (article_key)
WHERE feed_id IS NOT NULL AND order_id IS NOT NULL AND quantity IS NOT NULL
