SELECT src_row, price,
       try_cast(replace(regexp_extract(regexp_replace(price, '\p{Zs}', '', 'g'), '^[+-]?\d+,\d+$'), ',', '.')
                AS DECIMAL(18, 2)) AS suggested_amount
FROM stg_products WHERE suggested_amount IS NOT NULL
