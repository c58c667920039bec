WITH
staged AS (
    SELECT DISTINCT ON (customer_id, load_no) *, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM customer_rows WHERE customer_id IS NOT NULL ORDER BY row_seq
),
versions AS (FROM staged QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY load_no))
SELECT
    customer_id,
    load_no AS valid_from_load,
    lead(load_no) OVER (PARTITION BY customer_id ORDER BY load_no) AS valid_to_load,
    valid_to_load IS NULL AS is_current,
    customer_zip_code_prefix, customer_city, customer_state
FROM versions
