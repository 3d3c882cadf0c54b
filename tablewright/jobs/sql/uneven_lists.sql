SELECT src_row, token_no AS token_count, token_no // 2 AS pair_count FROM tokens
WHERE feed_id IS NULL AND next_token IS NULL AND token_no % 2 = 1
