SELECT * EXCLUDE (load_no) FROM category_rows
