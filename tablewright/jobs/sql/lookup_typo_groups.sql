WITH RECURSIVE patterns AS (
    -- Each name with one character, or one gap between characters, left open.
    SELECT lookup_name, name_key, name_key[:place // 2] AS head, name_key[place // 2 + place % 2 + 1:] AS tail
    FROM (SELECT *, unnest(range(2 * length(name_key) + 1)) AS place FROM members WHERE length(name_key) >= 5)
),
links AS (
    SELECT DISTINCT lookup_name, a.name_key AS one, b.name_key AS other
    FROM patterns a JOIN patterns b USING (lookup_name, head, tail)
),
reachable (lookup_name, name_key, other) AS (
    SELECT lookup_name, name_key, name_key FROM members WHERE lookup_name <> 'order_statuses'
    UNION
    SELECT r.lookup_name, name_key, l.other
    FROM reachable r JOIN links l ON l.lookup_name = r.lookup_name AND l.one = r.other
)
SELECT r.lookup_name, r.name_key, max(m.row_count) FILTER (other = r.name_key) AS row_count,
       first(other ORDER BY m.row_count DESC, other) AS group_key, count(*) AS group_size
FROM reachable r JOIN members m ON m.lookup_name = r.lookup_name AND m.name_key = other
GROUP BY 1, 2
