SELECT article_key, if(old.src_row IS NULL, 'added', 'changed') AS change,
       if(change = 'added', NULL, concat_ws(',',
           if(old.article <> new.article, 'article', NULL),
           if(old.title IS DISTINCT FROM new.title, 'title', NULL),
           if(old.unit IS DISTINCT FROM new.unit, 'unit', NULL),
           if(old.price IS DISTINCT FROM new.price, 'price', NULL),
           if(old.category_key <> new.category_key, 'category_id', NULL),
           if(old.manufacturer_key <> new.manufacturer_key, 'manufacturer_id', NULL),
           if(old.supplier_key <> new.supplier_key, 'supplier_id', NULL),
           if(old.current_discount IS DISTINCT FROM new.current_discount, 'current_discount', NULL),
           if(old.quantity_in_stock IS DISTINCT FROM new.quantity_in_stock, 'quantity_in_stock', NULL),
           if(old.description IS DISTINCT FROM new.description, 'description', NULL),
           if(old.photo IS DISTINCT FROM new.photo, 'photo', NULL))) AS changed_columns
FROM merged_products new LEFT JOIN unique_products old USING (article_key)
WHERE changed_columns IS DISTINCT FROM ''
