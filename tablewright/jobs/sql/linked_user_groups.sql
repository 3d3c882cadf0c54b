WITH RECURSIVE links AS (
    SELECT a.user_id AS one, b.user_id AS other FROM users a JOIN users b USING (name_key) WHERE name_key <> ''
    UNION SELECT a.user_id, b.user_id FROM users a JOIN users b ON lower(a.login) = lower(b.login) WHERE a.login <> ''
),
reachable (user_id, other) AS (
    SELECT user_id, user_id FROM users
    UNION SELECT user_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) FILTER (role_id = 3) OVER (PARTITION BY group_id) AS client_count
FROM (SELECT user_id, min(other) AS group_id FROM reachable GROUP BY 1) JOIN users USING (user_id)
