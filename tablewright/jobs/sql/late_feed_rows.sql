SELECT feed_id, exported_at,
       (max(epoch_us(exported_at)) OVER (ORDER BY feed_id) - epoch_us(exported_at)) // 1000000 AS lag_seconds
FROM order_records WHERE feed_id IS NOT NULL QUALIFY lag_seconds >= 3600
