WITH first_records AS (
    SELECT feed_id FROM order_records WHERE feed_id IS NOT NULL AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at, feed_id) = 1
)
SELECT order_id, pair_no, e.article_key, quantity, version_no, price, current_discount
FROM entries e JOIN first_records USING (feed_id)
LEFT JOIN price_history h ON h.article_key = e.article_key
     AND coalesce(valid_from, '-infinity') <= exported_at AND exported_at < coalesce(valid_to, 'infinity')
WHERE quantity IS NOT NULL AND e.article_key IN (SELECT article_key FROM price_history)
