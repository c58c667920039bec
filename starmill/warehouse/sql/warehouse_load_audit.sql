WITH
staging(table_name, rows_read, rows_staged) AS (
    SELECT 'dim_date', count(*), (SELECT count(DISTINCT order_purchase_timestamp::DATE) FROM dated_orders)
    FROM raw_orders
    UNION ALL SELECT 'dim_geolocation', count(*), count(DISTINCT geolocation_zip_code_prefix) FROM raw_geolocation
    UNION ALL SELECT 'dim_product_name', count(*), count(*) FROM raw_categories
    UNION ALL SELECT 'dim_products', count(*), count(DISTINCT [product_id]) FROM raw_products
    UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT [customer_id]) FILTER (customer_unique_id IS NOT NULL)
    FROM raw_customers
    UNION ALL SELECT 'dim_sellers', count(*), count(DISTINCT [seller_id]) FROM raw_sellers
    UNION ALL SELECT 'dim_orders', count(*), count(DISTINCT [order_id]) FROM raw_orders
    UNION ALL SELECT 'dim_orders_details', count(*), count(DISTINCT [review_id]) FROM raw_order_reviews
    UNION ALL SELECT 'dim_order_payments', count(*), count(*) FROM raw_order_payments
    UNION ALL SELECT 'fact_order_items', count(*), count(order_id || product_id) FROM raw_order_items
),
identified(table_name, with_ids, keys) AS (
    SELECT 'dim_date', count(order_id), (SELECT rows_staged FROM staging WHERE table_name = 'dim_date') FROM raw_orders
    UNION ALL SELECT 'dim_geolocation', count(*), count(DISTINCT geolocation_zip_code_prefix) FROM point_rows
    UNION ALL SELECT 'dim_product_name', count(product_category_name), count(DISTINCT product_category_name)
    FROM category_rows
    UNION ALL SELECT 'dim_products', count(product_id), count(DISTINCT product_id) FROM raw_products
    UNION ALL SELECT 'dim_customers', count(customer_id), count(DISTINCT customer_id) FROM customer_rows
    UNION ALL SELECT 'dim_sellers', count(seller_id), count(DISTINCT seller_id) FROM raw_sellers
    UNION ALL SELECT 'dim_orders', count(order_id), count(DISTINCT order_id) FROM raw_orders
    UNION ALL SELECT 'dim_orders_details', count(review_id), count(DISTINCT review_id) FROM raw_order_reviews
    UNION ALL SELECT 'dim_order_payments', count(order_id || payment_sequential), (SELECT count(*) FROM first_payments)
    FROM raw_order_payments
    UNION ALL
    SELECT 'fact_order_items', count(order_id || order_item_id || product_id), (SELECT count(*) FROM first_lines)
    FROM raw_order_items
)
SELECT
    staging.*,
    rows_read - with_ids AS rows_unidentified,
    with_ids - keys AS rows_folded,
    keys - row_count AS rows_rejected,
    0::BIGINT AS rows_unchanged,
    row_count AS rows_inserted,
    0::BIGINT AS rows_updated,
    row_count
FROM staging JOIN identified USING (table_name) JOIN sizes_after_full_load USING (table_name)
