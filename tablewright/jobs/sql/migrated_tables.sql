-- Shared definitions: the typed records and the migrated tables. Unused ones cost nothing.
WITH RECURSIVE
-- The fixed roles: administrator, manager and authorized client.
roles (role_id, role_name) AS (
    VALUES (1::BIGINT, 'Администратор'), (2, 'Менеджер'), (3, 'Авторизированный клиент')
),
lookup_values (lookup_name, spelling) AS (
    SELECT 'order_statuses', trim(status, ' ') FROM stg_orders
    UNION ALL SELECT 'categories', trim(category, ' ') FROM stg_products
    UNION ALL SELECT 'manufacturers', trim(manufacturer, ' ') FROM stg_products
    UNION ALL SELECT 'suppliers', trim(supplier, ' ') FROM stg_products
),
members AS (
    SELECT lookup_name, lower(spelling) AS name_key, min(spelling) AS name, count(*) AS row_count,
           row_number() OVER (PARTITION BY lookup_name ORDER BY min(spelling)) AS id
    FROM lookup_values WHERE spelling IS NOT NULL GROUP BY 1, 2
),
pickup_points AS (
    SELECT row_number() OVER (ORDER BY src_row) AS pickup_point_id, trim(postal_code, ' ') AS postal_code,
           trim(city, ' ') AS city, trim(street, ' ') AS street, trim(house, ' ') AS house
    FROM stg_points
),
all_users AS (
    SELECT row_number() OVER (ORDER BY feed_id NULLS FIRST, src_row) AS user_id, role_id,
           trim(u.full_name, ' ') AS full_name, trim(login, ' ') AS login, trim(password, ' ') AS password,
           src_row, feed_id, lower(trim(u.full_name, ' ')) AS name_key
    FROM (FROM stg_users UNION ALL BY NAME SELECT DISTINCT * FROM user_feed) u
    JOIN roles ON lower(trim(u.role_name, ' ')) = lower(roles.role_name)
),
users AS (FROM all_users WHERE feed_id IS NULL),
product_records AS (
    SELECT src_row, feed_id, exported_at, trim(p.article, ' ') AS article, lower(trim(p.article, ' ')) AS article_key,
           trim(title, ' ') AS title, trim(unit, ' ') AS unit, trim(description, ' ') AS description,
           trim(photo, ' ') AS photo, lower(trim(category, ' ')) AS category_key,
           lower(trim(manufacturer, ' ')) AS manufacturer_key, lower(trim(supplier, ' ')) AS supplier_key,
           try_cast(regexp_extract(regexp_replace(price_text, '\p{Zs}', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
                    AS DECIMAL(18, 2)) AS price,
           try_cast(regexp_extract(discount, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS current_discount,
           try_cast(regexp_extract(stock, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS quantity_in_stock,
           CASE WHEN category IS NULL THEN 'missing_category'
                WHEN manufacturer IS NULL THEN 'missing_manufacturer'
                WHEN supplier IS NULL THEN 'missing_supplier'
                WHEN (price IS NULL) > (price_text IS NULL) OR (current_discount IS NULL) > (discount IS NULL)
                  OR (quantity_in_stock IS NULL) > (stock IS NULL) THEN 'malformed_value' END AS reason
    FROM (SELECT * RENAME (price AS price_text)
          FROM (FROM stg_products UNION ALL BY NAME SELECT DISTINCT * FROM product_feed)) p
),
products AS (
    SELECT p.*, c.id AS category_id, m.id AS manufacturer_id, s.id AS supplier_id,
           c.name AS category_name, m.name AS manufacturer_name, s.name AS supplier_name
    FROM product_records p
    JOIN members c ON c.lookup_name = 'categories' AND c.name_key = category_key
    JOIN members m ON m.lookup_name = 'manufacturers' AND m.name_key = manufacturer_key
    JOIN members s ON s.lookup_name = 'suppliers' AND s.name_key = supplier_key
    WHERE feed_id IS NULL AND reason IS NULL
),
unique_products AS (
    SELECT *, count(*) OVER (PARTITION BY article_key) AS copies FROM products WHERE article IS NOT NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY article_key)
),
merged_products AS (
    SELECT *, CASE WHEN feed_id IS NULL THEN 'kept'
                   WHEN count(src_row) OVER (PARTITION BY article_key) > 0 THEN 'updated' ELSE 'inserted' END AS action
    FROM product_records WHERE reason IS NULL AND article IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_key ORDER BY exported_at DESC, feed_id DESC, src_row DESC) = 1
),
price_history AS (
    SELECT article_key, row_number() OVER timeline AS version_no, price, current_discount,
           exported_at AS valid_from, lead(exported_at) OVER timeline AS valid_to
    FROM (
        FROM (FROM product_records WHERE reason IS NULL AND article IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY article_key, exported_at ORDER BY feed_id DESC, src_row DESC) = 1)
        QUALIFY [price, current_discount] IS DISTINCT FROM
                lag([price, current_discount]) OVER (PARTITION BY article_key ORDER BY exported_at NULLS FIRST)
    )
    WINDOW timeline AS (PARTITION BY article_key ORDER BY exported_at NULLS FIRST)
),
order_records AS (
    SELECT src_row, feed_id, exported_at, order_no, items,
           lower(trim(client_name, ' ')) AS name_key, lower(trim(status, ' ')) AS status_key,
           try_cast(regexp_extract(order_no, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS order_id,
           try_cast(regexp_extract(pickup_point, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS pickup_point_id,
           try_cast(regexp_extract(code, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS receive_code,
           CASE WHEN regexp_full_match(ordered, ' *\d\d?\.\d\d?\.\d{4} *') AND ordered NOT LIKE '%.0000%'
                THEN try_strptime(trim(ordered), '%d.%m.%Y')::DATE END AS order_date,
           CASE WHEN regexp_full_match(delivered, ' *\d\d?\.\d\d?\.\d{4} *') AND delivered NOT LIKE '%.0000%'
                THEN try_strptime(trim(delivered), '%d.%m.%Y')::DATE END AS delivery_date,
           CASE WHEN status IS NULL THEN 'missing_status'
                WHEN order_no IS NULL THEN 'missing_order_no'
                WHEN order_id IS NULL OR (pickup_point_id IS NULL) > (pickup_point IS NULL)
                  OR (receive_code IS NULL) > (code IS NULL) OR (order_date IS NULL) > (ordered IS NULL)
                  OR (delivery_date IS NULL) > (delivered IS NULL) THEN 'malformed_value' END AS reason
    FROM (SELECT * RENAME (order_date AS ordered, delivery_date AS delivered, receive_code AS code)
          FROM (FROM stg_orders UNION ALL BY NAME SELECT DISTINCT * FROM order_feed))
),
sales_orders AS (
    SELECT o.*, u.user_id, s.id AS status_id, s.name AS status_name
    FROM order_records o
    JOIN members s ON s.lookup_name = 'order_statuses' AND s.name_key = o.status_key
    LEFT JOIN (FROM users WHERE role_id = 3) u ON u.name_key = o.name_key
    WHERE o.feed_id IS NULL AND reason IS NULL
),
unique_orders AS (
    SELECT *, count(DISTINCT src_row) OVER (PARTITION BY order_id) AS copies,
           count(user_id) OVER (PARTITION BY src_row) AS client_matches
    FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_row DESC, user_id) = 1
),
newest_orders AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
           min(exported_at) OVER (PARTITION BY order_id) AS first_exported_at
    FROM order_records WHERE feed_id IS NOT NULL AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, feed_id DESC) = 1
),
merged_orders AS (
    SELECT order_id, order_date, delivery_date, pickup_point_id, user_id, receive_code, status_key
    FROM unique_orders ANTI JOIN newest_orders USING (order_id)
    UNION ALL
    SELECT order_id, order_date, delivery_date, pickup_point_id,
           (SELECT min(user_id) FROM all_users u WHERE role_id = 3 AND u.name_key = o.name_key), receive_code, status_key
    FROM newest_orders o
),
merged_members AS (
    FROM (SELECT unnest(['categories', 'manufacturers', 'suppliers']) AS lookup_name,
                 unnest([category_key, manufacturer_key, supplier_key]) AS name_key
          FROM product_records
          UNION SELECT 'order_statuses', status_key FROM order_records)
    WHERE name_key IS NOT NULL
),
tokens AS (
    SELECT * EXCLUDE (place), place::INTEGER AS token_no, trim(left(raw_token, 100), ' ') AS token,
           lead(token) OVER (PARTITION BY src_row, feed_id ORDER BY place) AS next_token
    FROM (SELECT src_row, feed_id, exported_at, order_id, unnest(string_split(items, ',')) AS raw_token,
                 generate_subscripts(string_split(items, ','), 1) AS place
          FROM order_records)
),
entries AS (
    SELECT src_row, feed_id, exported_at, order_id, (token_no + 1) // 2 AS pair_no, token AS article,
           lower(token) AS article_key, next_token AS quantity_text,
           if(next_token = '', 0, try_cast(regexp_extract(next_token, '^[+-]?[0-9]+$') AS INTEGER)) AS quantity
    FROM tokens WHERE token_no % 2 = 1 AND (next_token IS NOT NULL OR token <> '')
),
order_lines AS (
    FROM entries SEMI JOIN products USING (article_key)
    WHERE feed_id IS NULL AND order_id IS NOT NULL AND quantity IS NOT NULL
),
refreshed_lines AS (
    FROM order_lines ANTI JOIN newest_orders USING (order_id)
    UNION ALL
    FROM entries SEMI JOIN newest_orders USING (feed_id) SEMI JOIN merged_products USING (article_key)
    WHERE quantity IS NOT NULL
),
facts AS (
    SELECT o.order_id, pair_no, order_date, status_name, user_id, city, l.article, l.article_key, category_name,
           manufacturer_name, supplier_name, quantity, price,
           round(quantity * price::DECIMAL(38, 2) * (100 - coalesce(current_discount, 0)::BIGINT) * 0.01, 2)
               ::DECIMAL(38, 2) AS net_amount
    FROM order_lines l
    JOIN unique_orders o ON o.src_row = l.src_row
    JOIN unique_products p ON p.article_key = l.article_key
    LEFT JOIN pickup_points USING (pickup_point_id)
),
-- Each table gets one more row without a src_row, so that an empty table still has its columns.
cells AS (
    SELECT 'stg_points' AS table_name, *
    FROM (FROM stg_points UNION ALL BY NAME SELECT NULL::BIGINT AS src_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_row))))
    UNION ALL SELECT 'stg_users', *
    FROM (SELECT * EXCLUDE (password) FROM stg_users UNION ALL BY NAME SELECT NULL::BIGINT AS src_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_row))))
    UNION ALL SELECT 'stg_products', *
    FROM (FROM stg_products UNION ALL BY NAME SELECT NULL::BIGINT AS src_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_row))))
    UNION ALL SELECT 'stg_orders', *
    FROM (FROM stg_orders UNION ALL BY NAME SELECT NULL::BIGINT AS src_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_row))))
),
-- Each sheet's staging columns, beside the column names that its Russian headers give.
sheet_columns (sheet, staging_name, column_name) AS (
    SELECT 'points', unnest(['postal_code', 'city', 'street', 'house']),
           unnest(['Почтовый_индекс', 'Город', 'Улица', 'Дом'])
    UNION ALL
    SELECT 'users', unnest(['role_name', 'full_name', 'login', 'password']),
           unnest(['Роль_сотрудника', 'ФИО', 'Логин', 'Пароль'])
    UNION ALL
    SELECT 'products', unnest(['article', 'title', 'unit', 'price', 'supplier', 'manufacturer', 'category',
                               'discount', 'stock', 'description', 'photo']),
           unnest(['Артикул', 'Наименование_товара', 'Единица_измерения', 'Цена', 'Поставщик', 'Производитель',
                   'Категория_товара', 'Действующая_скидка', 'Кол_во_на_складе', 'Описание_товара', 'Фото'])
    UNION ALL
    SELECT 'orders', unnest(['order_no', 'items', 'order_date', 'delivery_date', 'pickup_point', 'client_name',
                             'receive_code', 'status']),
           unnest(['Номер_заказа', 'Артикул_заказа', 'Дата_заказа', 'Дата_доставки', 'Адрес_пункта_выдачи',
                   'ФИО_авторизированного_клиента', 'Код_для_получения', 'Статус_заказа'])
),
file_lines AS (
    SELECT *, trim(text, ' ') = '' AS is_blank,
           list_transform(
               if(separator = ';', regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                                   regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)),
               lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (SELECT file_name, line_id, split_part(file_name, '_', 1) AS sheet, row_number() OVER in_file = 1 AS is_header,
                 if(contains(first(line) OVER in_file, ';'), ';', ',') AS separator,
                 starts_with(line, chr(65279)) AS has_bom,
                 regexp_replace(if(is_header AND has_bom, line[2:], line), '\r$', '') AS text
          FROM export_lines WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id))
),
header_fields AS (
    SELECT file_name, sheet, column_no::INTEGER AS column_no, raw_name, column_name, staging_name
    FROM (SELECT *, translate(trim(raw_name, ' '), ' -', '__') AS column_name
          FROM (SELECT file_name, sheet, unnest(fields) AS raw_name, generate_subscripts(fields, 1) AS column_no
                FROM file_lines WHERE is_header))
    LEFT JOIN sheet_columns USING (sheet, column_name)
),
file_layouts AS (
    SELECT file_name, count(*) AS width,
           coalesce(count(staging_name) = any_value(needed) AND count(DISTINCT staging_name) = any_value(needed),
                    false) AS accepted
    FROM header_fields LEFT JOIN (SELECT sheet, count(*) AS needed FROM sheet_columns GROUP BY 1) USING (sheet)
    GROUP BY 1
),
imported AS (
    SELECT l.sheet, file_name, line_id, row_number() OVER (PARTITION BY l.sheet ORDER BY file_name, line_id) AS src_row,
           map(list(staging_name), list(if(len(fields) = width, nullif(fields[column_no], ''), NULL))) AS cell
    FROM file_lines l JOIN file_layouts USING (file_name) JOIN header_fields USING (file_name)
    WHERE accepted AND staging_name IS NOT NULL AND NOT is_header AND NOT is_blank
      AND (len(fields) = width OR l.sheet = 'points')
    GROUP BY l.sheet, file_name, line_id
),
table_summary (step_no, table_name, row_count, key_count) AS (
    SELECT 1, 'roles', count(*), count(*) FROM roles
    UNION ALL SELECT 2, 'order_statuses', count(*), count(*) FROM members WHERE lookup_name = 'order_statuses'
    UNION ALL SELECT 3, 'categories', count(*), count(*) FROM members WHERE lookup_name = 'categories'
    UNION ALL SELECT 4, 'manufacturers', count(*), count(*) FROM members WHERE lookup_name = 'manufacturers'
    UNION ALL SELECT 5, 'suppliers', count(*), count(*) FROM members WHERE lookup_name = 'suppliers'
    UNION ALL SELECT 6, 'pickup_points', count(*), count(*) FROM pickup_points
    UNION ALL SELECT 7, 'users', count(*), count(*) FROM users
    UNION ALL SELECT 8, 'products', count(*), count(DISTINCT article_key) FROM products
    UNION ALL SELECT 9, 'sales_orders', count(*), count(DISTINCT order_id) FROM sales_orders
    UNION ALL SELECT 10, 'order_lines', count(*), count(DISTINCT order_id) FROM order_lines
)
