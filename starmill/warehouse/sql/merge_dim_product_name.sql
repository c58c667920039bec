SELECT DISTINCT ON (product_category_name) product_category_name, product_category_name_english
FROM category_rows
WHERE product_category_name IS NOT NULL
ORDER BY load_no, row_seq
