SELECT src_row, article, title, unit, price, category_id, manufacturer_id, supplier_id, current_discount,
       quantity_in_stock, description, photo, category_name, manufacturer_name, supplier_name
FROM products
