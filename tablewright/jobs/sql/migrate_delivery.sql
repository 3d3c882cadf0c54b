WITH reasons (sheet, src_row, reason) AS (
    SELECT 'users', src_row, if(role_name IS NULL, 'missing_role', 'unknown_role') FROM stg_users ANTI JOIN users USING (src_row)
    UNION ALL SELECT 'products', src_row, reason FROM product_records
    UNION ALL SELECT 'orders', src_row, reason FROM order_records
)
SELECT file_name, line_no, sheet, src_row,
       CASE WHEN sheet IS NULL THEN 'refused' WHEN is_ragged THEN 'ragged' WHEN is_held THEN 'held'
            ELSE coalesce(reason, 'loaded') END AS outcome
FROM delivered_lines LEFT JOIN reasons USING (sheet, src_row)
