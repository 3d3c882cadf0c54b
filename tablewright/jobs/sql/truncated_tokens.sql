SELECT src_row, token_no, length(raw_token)::INTEGER AS full_length, token FROM tokens
WHERE feed_id IS NULL AND length(raw_token) > 100
