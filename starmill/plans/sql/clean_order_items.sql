SELECT * EXCLUDE (load_no) FROM line_rows WHERE order_id IS NOT NULL AND product_id IS NOT NULL
