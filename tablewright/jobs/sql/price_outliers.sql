SELECT src_row, article, category_name, price,
       quantile_disc(price, 0.5) OVER (PARTITION BY category_name) AS median_price,
       CASE WHEN price > 10 * median_price::DECIMAL(38, 2) THEN 'high'
            WHEN 10 * price::DECIMAL(38, 2) < median_price THEN 'low' END AS direction
FROM products WHERE price > 0
QUALIFY count(*) OVER (PARTITION BY category_name) >= 5 AND direction IS NOT NULL
