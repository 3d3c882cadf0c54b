SELECT article_key, title, price, current_discount, quantity_in_stock, category_key, feed_id, action
FROM merged_products
