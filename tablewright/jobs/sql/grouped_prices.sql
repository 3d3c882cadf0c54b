SELECT src_row, s.price, r.price AS amount FROM stg_products s JOIN product_records r USING (src_row)
WHERE regexp_matches(s.price, '\d\p{Zs}+\d')
