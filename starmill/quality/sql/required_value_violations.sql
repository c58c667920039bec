WITH
required(source_name, row_seq, load_no, column_name, is_null) AS (
    SELECT 'customers', * FROM (SELECT row_seq, load_no, COLUMNS('_id$') IS NULL FROM raw_customers)
    UNPIVOT (is_null FOR name IN (customer_id, customer_unique_id))
    UNION ALL SELECT 'geolocation', row_seq, load_no, 'geolocation_zip_code_prefix', geolocation_zip_code_prefix IS NULL
    FROM raw_geolocation
    UNION ALL SELECT 'categories', row_seq, load_no, 'product_category_name', product_category_name IS NULL
    FROM raw_categories
    UNION ALL SELECT 'products', row_seq, load_no, 'product_id', product_id IS NULL FROM raw_products
    UNION ALL SELECT 'sellers', row_seq, load_no, 'seller_id', seller_id IS NULL FROM raw_sellers
    UNION ALL SELECT 'orders', * FROM (SELECT row_seq, load_no, COLUMNS('order_id|purchase') IS NULL FROM raw_orders)
    UNPIVOT (is_null FOR name IN (order_id, order_purchase_timestamp))
    UNION ALL SELECT 'order_reviews', * FROM (SELECT row_seq, load_no, COLUMNS('_id$') IS NULL FROM raw_order_reviews)
    UNPIVOT (is_null FOR name IN (review_id, order_id))
    UNION ALL SELECT 'order_payments', *
    FROM (SELECT row_seq, load_no, COLUMNS('_id$|sequential') IS NULL FROM raw_order_payments)
    UNPIVOT (is_null FOR name IN (order_id, payment_sequential))
    UNION ALL SELECT 'order_items', *
    FROM (SELECT row_seq, load_no, COLUMNS('order|product') IS NULL FROM raw_order_items)
    UNPIVOT (is_null FOR name IN (order_id, order_item_id, product_id))
),
times AS (
    UNPIVOT (
        SELECT 'orders' AS source_name, 'written' AS form, * FROM raw_orders
        UNION ALL BY NAME SELECT 'orders' AS source_name, 'read' AS form, * FROM order_rows
        UNION ALL BY NAME SELECT 'order_reviews' AS source_name, 'written' AS form, * FROM raw_order_reviews
        UNION ALL BY NAME SELECT 'order_reviews' AS source_name, 'read' AS form, * FROM review_rows
        UNION ALL BY NAME SELECT 'order_items' AS source_name, 'written' AS form, * FROM raw_order_items
        UNION ALL BY NAME SELECT 'order_items' AS source_name, 'read' AS form, * FROM line_rows
    ) ON COLUMNS('_(timestamp|at|date)$') INTO NAME column_name VALUE known_time
)
SELECT source_name, row_seq, column_name, load_no, 'null' AS problem FROM required WHERE is_null
UNION
SELECT source_name, row_seq, column_name, load_no, 'unreadable' FROM times
GROUP BY ALL
HAVING bool_and(form = 'written')
