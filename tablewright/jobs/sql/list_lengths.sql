SELECT token_no AS token_count, count(*) AS list_count FROM tokens
WHERE feed_id IS NULL AND next_token IS NULL GROUP BY 1
