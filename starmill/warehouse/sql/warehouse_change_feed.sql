WITH
load_products AS (
    SELECT DISTINCT ON (product_id, load_no)
        load_no, product_id, product_category_name,
        coalesce(
            COLUMNS('_(lenght|qty|g|cm)$'),
            median(COLUMNS('_(lenght|qty|g|cm)$')) OVER (PARTITION BY load_no, product_category_name)
        )
    FROM product_rows ORDER BY row_seq
),
load_names AS (
    SELECT DISTINCT ON (load_no, product_category_name) * EXCLUDE (row_seq) FROM category_rows ORDER BY row_seq
),

-- What each load offers for a key of the tables that take updates, in the columns that an update overwrites.
offers AS (
    SELECT 'dim_products' AS table_name, product_id AS key_id, * EXCLUDE (product_id)
    FROM load_products LEFT JOIN load_names USING (load_no, product_category_name)
    UNION ALL BY NAME (
        SELECT DISTINCT ON (customer_id, load_no)
            'dim_customers' AS table_name, customer_id AS key_id, load_no, COLUMNS('_(prefix|city|state)$')
        FROM customer_rows ORDER BY row_seq
    )
    UNION ALL BY NAME (
        SELECT DISTINCT ON (seller_id, load_no)
            'dim_sellers' AS table_name, seller_id AS key_id, load_no, COLUMNS('_(prefix|city|state)$')
        FROM seller_rows ORDER BY row_seq
    )
    UNION ALL BY NAME SELECT 'dim_orders' AS table_name, order_id AS key_id, load_no, order_status FROM accepted_orders
    UNION ALL BY NAME
    SELECT
        'dim_orders_details' AS table_name, review_id AS key_id, load_no, review_score,
        coalesce(COLUMNS('_comment_'), 'no comment provided'), review_creation_date, review_answer_timestamp
    FROM reviews_of_stored_orders
    QUALIFY order_id = arg_min(order_id, load_no) OVER (PARTITION BY review_id)
),
offered_values AS (
    FROM (SELECT table_name, key_id, load_no, COLUMNS(* EXCLUDE (table_name, key_id, load_no))::TEXT FROM offers)
    UNPIVOT INCLUDE NULLS (offered FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key_id, load_no))))
),
differences AS (
    FROM offered_values
    WHERE key_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY table_name, key_id, column_name ORDER BY load_no)
    QUALIFY offered IS DISTINCT FROM lag(offered, 1, offered) OVER earlier
),
new_keys(load_no, table_name, key_id, key_number) AS (
    SELECT min(load_no), table_name, key_id, 0 FROM offers GROUP BY table_name, key_id
    UNION ALL SELECT min(load_no), 'dim_date', strftime(order_purchase_timestamp, '%Y%m%d') AS day, 0
    FROM candidate_orders GROUP BY day
    UNION ALL SELECT min(load_no), 'dim_geolocation', geolocation_zip_code_prefix, 0
    FROM point_rows GROUP BY geolocation_zip_code_prefix
    UNION ALL SELECT min(load_no), 'dim_product_name', product_category_name, 0
    FROM category_rows GROUP BY product_category_name
    UNION ALL SELECT load_no, 'dim_order_payments', order_id, payment_sequential FROM stored_payments
    UNION ALL SELECT load_no, 'fact_order_items', order_id, order_item_id FROM stored_lines
)
SELECT *, 'inserted' AS change_type, NULL::TEXT AS changed_columns FROM new_keys WHERE key_id IS NOT NULL
UNION ALL
SELECT load_no, table_name, key_id, 0, 'updated', string_agg(column_name, ',' ORDER BY column_name)
FROM differences GROUP BY load_no, table_name, key_id
