SELECT src_row, pair_no, article, quantity_text,
       CASE WHEN order_id IS NULL THEN 'bad_order_no'
            WHEN quantity_text IS NULL THEN 'no_quantity'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN article_key IN (SELECT lower(trim(p.article, ' ')) FROM stg_products p) THEN 'dropped_product'
            ELSE 'unknown_article' END AS reason
FROM entries ANTI JOIN order_lines USING (src_row, pair_no) WHERE feed_id IS NULL
