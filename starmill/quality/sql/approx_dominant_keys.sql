SELECT
    column_name, key_value, count(*) AS approx_rows,
    (sum(approx_rows) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM (
    SELECT 'geolocation_zip_code_prefix', geolocation_zip_code_prefix FROM raw_geolocation
    UNION ALL SELECT 'seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'customer_unique_id', customer_unique_id FROM raw_customers
) AS uses(column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY 1, 2
QUALIFY approx_rows >= 0.003::DOUBLE * total_rows
