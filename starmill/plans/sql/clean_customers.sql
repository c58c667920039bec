SELECT DISTINCT ON (customer_id) * EXCLUDE (row_seq, load_no) FROM customer_rows ORDER BY row_seq
