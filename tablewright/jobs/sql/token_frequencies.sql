SELECT token, count(*) AS occurrences FROM tokens WHERE feed_id IS NULL GROUP BY 1
