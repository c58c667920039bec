WITH
sent(table_name, load_no) AS (
    SELECT 'dim_customers', load_no FROM raw_customers UNION ALL SELECT 'dim_sellers', load_no FROM raw_sellers
),
cleaned(table_name, load_no, row_seq, id, address) AS (
    SELECT 'dim_customers', load_no, row_seq, customer_id, [customer_zip_code_prefix, customer_city, customer_state]
    FROM customer_rows
    UNION ALL
    SELECT 'dim_sellers', load_no, row_seq, seller_id, [seller_zip_code_prefix, seller_city, seller_state]
    FROM seller_rows
),
staged AS (
    SELECT *, lag(address) OVER (PARTITION BY table_name, id ORDER BY load_no) AS previous
    FROM (SELECT DISTINCT ON (table_name, load_no, id) * FROM cleaned WHERE id IS NOT NULL ORDER BY row_seq)
)
SELECT
    table_name,
    load_no,
    count(id) FILTER (previous IS NULL) AS inserted,
    count(previous) FILTER (previous IS DISTINCT FROM address) AS updated,
    count(previous) FILTER (previous IS NOT DISTINCT FROM address) AS unchanged,
    any_value(rows_sent) - count(id) AS dropped
FROM (SELECT *, count(*) AS rows_sent FROM sent GROUP BY ALL) LEFT JOIN staged USING (table_name, load_no)
GROUP BY ALL
