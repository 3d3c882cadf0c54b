SELECT src_row, cell['article'] AS article, cell['title'] AS title, cell['unit'] AS unit, cell['price'] AS price,
       cell['supplier'] AS supplier, cell['manufacturer'] AS manufacturer, cell['category'] AS category,
       cell['discount'] AS discount, cell['stock'] AS stock, cell['description'] AS description, cell['photo'] AS photo
FROM imported WHERE sheet = 'products'
