SELECT * EXCLUDE (load_no) FROM payment_rows
