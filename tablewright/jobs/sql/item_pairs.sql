SELECT src_row, (a.token_no + 1) // 2 AS pair_no, a.token AS article, b.token AS quantity_text
FROM tokens a JOIN tokens b USING (src_row) WHERE b.token_no = a.token_no + 1 AND b.token_no % 2 = 0
