SELECT * EXCLUDE (row_seq, load_no) FROM stored_payments
