WITH cleaned AS (
    SELECT pickup_point_id,
           nullif(lower(trim(regexp_replace(COLUMNS(* EXCLUDE (pickup_point_id)), '[\t\p{Zs}]+', ' ', 'g'), ' ')), '')
    FROM pickup_points
),
kept AS (
    SELECT p.pickup_point_id, coalesce(min(same.pickup_point_id), p.pickup_point_id) AS kept_point_id
    FROM cleaned p LEFT JOIN cleaned same USING (postal_code, city, street, house) GROUP BY 1
),
moved AS (FROM unique_orders JOIN kept USING (pickup_point_id))
SELECT *, (SELECT count(*) FROM moved WHERE moved.pickup_point_id = kept.pickup_point_id) AS orders_before,
       (SELECT count(*) FROM moved WHERE moved.kept_point_id = kept.pickup_point_id) AS orders_after
FROM kept
