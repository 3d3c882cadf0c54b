SELECT article_key, supplier_name, quantity_in_stock, open_quantity, open_orders,
       open_quantity - if(quantity_in_stock > 0, quantity_in_stock, 0) AS shortfall
FROM (SELECT article_key, sum(quantity)::BIGINT AS open_quantity, count(DISTINCT order_id) AS open_orders
      FROM facts WHERE quantity > 0 AND lower(status_name) IN ('оформлен', 'собирается') GROUP BY 1)
JOIN unique_products USING (article_key)
WHERE shortfall > 0
