SELECT DISTINCT ON (customer_id)
    customer_id,
    first(customer_unique_id) OVER (PARTITION BY customer_id ORDER BY load_no, row_seq) AS customer_unique_id,
    customer_zip_code_prefix, customer_city, customer_state
FROM customer_rows
WHERE customer_id IS NOT NULL
ORDER BY load_no DESC, row_seq
