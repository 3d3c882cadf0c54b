SELECT src_row, token_no, token, next_token FROM tokens WHERE feed_id IS NULL
