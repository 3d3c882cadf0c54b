WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY article_key) AS orders
    FROM (SELECT DISTINCT order_id, article_key FROM order_lines WHERE quantity > 0)
)
SELECT a.article_key AS article_a, b.article_key AS article_b, count(*) AS both_orders, a.orders AS a_orders,
       b.orders AS b_orders, count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.article_key < b.article_key
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
