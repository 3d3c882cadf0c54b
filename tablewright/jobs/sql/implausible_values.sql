WITH breaches (rule, src_row) AS (
    SELECT 'negative_price', src_row FROM products WHERE price < 0
    UNION ALL SELECT 'discount_out_of_range', src_row FROM products WHERE current_discount NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'negative_stock', src_row FROM products WHERE quantity_in_stock < 0
    UNION ALL SELECT DISTINCT 'delivery_before_order', src_row FROM sales_orders WHERE delivery_date < order_date
    UNION ALL SELECT 'quantity_not_positive', src_row FROM order_lines WHERE quantity <= 0
)
SELECT rule, src_row, count(*) AS violations FROM breaches GROUP BY 1, 2
