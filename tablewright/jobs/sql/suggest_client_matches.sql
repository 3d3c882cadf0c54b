WITH clients AS (FROM users WHERE role_id = 3 AND name_key <> ''),
strangers AS (
    SELECT name_key, count(*) AS order_rows FROM order_records ANTI JOIN clients USING (name_key)
    WHERE feed_id IS NULL AND name_key <> '' GROUP BY 1
),
patterns AS (
    -- Each name with one character, or one gap between characters, left open.
    SELECT *, name_key[:place // 2] AS head, name_key[place // 2 + place % 2 + 1:] AS tail
    FROM (SELECT name_key, user_id, full_name, order_rows, unnest(range(2 * length(name_key) + 1)) AS place
          FROM (FROM clients UNION ALL BY NAME FROM strangers))
)
SELECT s.name_key, min(c.user_id) AS user_id, arg_min(c.full_name, c.user_id) AS full_name,
       count(DISTINCT c.user_id) AS candidates, s.order_rows
FROM patterns s JOIN patterns c USING (head, tail)
WHERE s.user_id IS NULL AND c.user_id IS NOT NULL GROUP BY 1, 5
