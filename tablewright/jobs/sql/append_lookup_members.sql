WITH offered (lookup_name, spelling) AS (
    SELECT unnest(['categories', 'manufacturers', 'suppliers']), trim(unnest([category, manufacturer, supplier]), ' ')
    FROM product_feed
),
final AS (
    SELECT lookup_name, name AS member_name, false AS is_new FROM members WHERE lookup_name <> 'order_statuses'
    UNION ALL
    SELECT lookup_name, min(spelling), true
    FROM offered o ANTI JOIN members m ON m.lookup_name = o.lookup_name AND name_key = lower(spelling)
    WHERE spelling IS NOT NULL GROUP BY lookup_name, lower(spelling)
)
SELECT lookup_name, member_name, row_number() OVER (PARTITION BY lookup_name ORDER BY is_new, member_name) AS member_id,
       is_new
FROM final
