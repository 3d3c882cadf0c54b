SELECT timezone('UTC', exported_at)::DATE AS export_day, sum(copies)::BIGINT AS deliveries, count(*) AS records,
       count(*) FILTER (reason LIKE 'missing%') AS missing_records,
       count(*) FILTER (reason = 'malformed_value') AS malformed_records,
       count(*) FILTER (reason IS NULL) AS loadable_records
FROM order_records JOIN (SELECT feed_id, count(*) AS copies FROM order_feed GROUP BY 1) USING (feed_id)
GROUP BY 1
