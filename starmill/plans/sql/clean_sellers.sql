SELECT DISTINCT ON (seller_id) * EXCLUDE (row_seq, load_no) FROM seller_rows ORDER BY row_seq
