SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY total_quantity DESC, article_key)::INTEGER AS rank_no,
       article_key, title, total_quantity, order_count
FROM (SELECT article_key, sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_id) AS order_count
      FROM facts GROUP BY 1)
JOIN unique_products USING (article_key)
QUALIFY rank_no <= 3
