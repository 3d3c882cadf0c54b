SELECT src_row, token_no FROM tokens WHERE feed_id IS NULL AND token = ''
