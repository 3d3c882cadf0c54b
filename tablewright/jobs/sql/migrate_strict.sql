WITH steps AS (
    SELECT *, CASE table_name
        WHEN 'products' THEN (SELECT count(src_row) FROM product_records WHERE reason = 'malformed_value')
        WHEN 'sales_orders' THEN (SELECT count(src_row) FROM order_records WHERE reason <> 'missing_status')
        ELSE 0 END AS bad_rows
    FROM table_summary
)
SELECT table_name, step_no,
       CASE sum(bad_rows) OVER (ORDER BY step_no) WHEN 0 THEN 'loaded' WHEN bad_rows THEN 'failed' ELSE 'skipped' END
           AS outcome,
       bad_rows, if(outcome = 'loaded', steps.row_count, NULL) AS row_count
FROM steps
