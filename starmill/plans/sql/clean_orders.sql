SELECT DISTINCT ON (order_id) * EXCLUDE (row_seq, load_no) FROM order_rows ORDER BY row_seq
