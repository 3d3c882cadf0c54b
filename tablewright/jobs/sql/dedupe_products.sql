SELECT article_key, src_row, title, price, current_discount, quantity_in_stock, category_name, manufacturer_name,
       supplier_name, copies
FROM unique_products
