WITH
keyed(source_name, load_no, key_id, key_number, version) AS (
    SELECT
        'categories', r.load_no, c.product_category_name, 0,
        json_array(r.product_category_name, r.product_category_name_english)
    FROM raw_categories r JOIN category_rows c USING (row_seq)
    UNION ALL SELECT 'customers', load_no, customer_id, 0, json_array(*COLUMNS(* EXCLUDE (row_seq))) FROM raw_customers
    UNION ALL SELECT 'products', load_no, product_id, 0, json_array(*COLUMNS(* EXCLUDE (row_seq))) FROM raw_products
    UNION ALL SELECT 'sellers', load_no, seller_id, 0, json_array(*COLUMNS(* EXCLUDE (row_seq))) FROM raw_sellers
    UNION ALL SELECT 'orders', load_no, order_id, 0, json_array(*COLUMNS(* EXCLUDE (row_seq))) FROM raw_orders
    UNION ALL SELECT 'order_reviews', load_no, review_id, 0, json_array(*COLUMNS(* EXCLUDE (row_seq)))
    FROM raw_order_reviews
    UNION ALL SELECT 'order_items', load_no, order_id, order_item_id, json_array(*COLUMNS(* EXCLUDE (row_seq)))
    FROM (
        SELECT * REPLACE (
            if(isnan(price), NULL, price) + 0 AS price,
            if(isnan(freight_value), NULL, freight_value) + 0 AS freight_value
        )
        FROM raw_order_items
    )
    UNION ALL SELECT 'order_payments', load_no, order_id, payment_sequential, json_array(*COLUMNS(* EXCLUDE (row_seq)))
    FROM (SELECT * REPLACE (if(isnan(payment_value), NULL, payment_value) + 0 AS payment_value) FROM raw_order_payments)
)
SELECT source_name, load_no, key_id, key_number, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM keyed
WHERE key_id IS NOT NULL AND key_number IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
