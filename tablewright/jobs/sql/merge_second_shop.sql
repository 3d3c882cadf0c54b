WITH renumbered AS (
    SELECT order_id, row_number() OVER (ORDER BY order_id)
           + (SELECT max(order_id) FROM (SELECT order_id FROM unique_orders UNION SELECT order_id FROM imported_shop_lines))
           AS merged_id
    FROM unique_orders SEMI JOIN imported_shop_lines USING (order_id)
), spellings AS (
    SELECT map(list(lookup_name || name_key), list(name)) AS stored FROM members
)
SELECT coalesce(merged_id, order_id) AS order_id, l.order_id AS source_order_id,
       user_id + (SELECT count(*) FROM users) AS user_id,
       pickup_point_id + (SELECT count(*) FROM pickup_points) AS pickup_point_id,
       coalesce(stored['order_statuses' || lower(status_name)], status_name) AS status_name, pair_no, article_key, quantity,
       coalesce(p.category_name, stored['categories' || lower(l.category_name)], l.category_name) AS category_name,
       coalesce(p.manufacturer_name, stored['manufacturers' || lower(l.manufacturer_name)], l.manufacturer_name)
           AS manufacturer_name,
       coalesce(p.supplier_name, stored['suppliers' || lower(l.supplier_name)], l.supplier_name) AS supplier_name
FROM imported_shop_lines l LEFT JOIN renumbered USING (order_id) LEFT JOIN unique_products p USING (article_key), spellings
