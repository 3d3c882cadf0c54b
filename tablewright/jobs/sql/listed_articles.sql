SELECT lower(token) AS article_key, count(*) AS occurrences FROM tokens
WHERE feed_id IS NULL AND token_no % 2 <> 0 GROUP BY 1
