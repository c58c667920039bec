SELECT * FROM (
    SELECT 'stage_date', count(*), (SELECT count(DISTINCT order_purchase_timestamp) FROM dated_orders) FROM raw_orders
    UNION ALL SELECT 'stage_geolocation', count(*), count(DISTINCT geolocation_zip_code_prefix) FROM raw_geolocation
    UNION ALL SELECT 'stage_product_name', count(*), count(*) FROM raw_categories
    UNION ALL SELECT 'stage_products', count(*), count(DISTINCT [product_id]) FROM raw_products
    UNION ALL SELECT 'stage_customers', count(*), count(DISTINCT [customer_id]) FILTER (customer_unique_id IS NOT NULL)
    FROM raw_customers
    UNION ALL SELECT 'stage_sellers', count(*), count(DISTINCT [seller_id]) FROM raw_sellers
    UNION ALL SELECT 'stage_orders', count(*), count(DISTINCT [order_id]) FROM raw_orders
    UNION ALL SELECT 'stage_orders_details', count(*), count(DISTINCT [review_id]) FROM raw_order_reviews
    UNION ALL SELECT 'stage_order_payments', count(*), count(*) FROM raw_order_payments
    UNION ALL SELECT 'stage_order_items', count(*), count(product_id) FILTER (order_purchase_timestamp IS NOT NULL)
    FROM raw_order_items LEFT JOIN dated_orders USING (order_id)
) AS audit(table_name, rows_in, rows_out)
