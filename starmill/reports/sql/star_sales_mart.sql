WITH sellers AS (SELECT DISTINCT ON (seller_id) * FROM seller_rows ORDER BY row_seq)
SELECT
    order_id, order_item_id, order_status, order_purchase_timestamp,
    strftime(order_purchase_timestamp, '%Y%m%d')::BIGINT AS date_key,
    isodow(order_purchase_timestamp) >= 6 AS is_weekend,
    price, freight_value, total_item_cost,
    customer_id, customer_unique_id, customer_zip_code_prefix, customer_state,
    home.geolocation_lat AS customer_lat, home.geolocation_lng AS customer_lng,
    seller_id, seller_zip_code_prefix, seller_state,
    shop.geolocation_lat AS seller_lat, shop.geolocation_lng AS seller_lng,
    product_id, product_category_name, product_category_name_english,
    product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
    product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM loaded_lines
JOIN loaded_orders USING (order_id)
JOIN imputed_products USING (product_id)
LEFT JOIN translations USING (product_category_name)
LEFT JOIN first_customers USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN zip_prefixes home ON home.geolocation_zip_code_prefix = customer_zip_code_prefix
LEFT JOIN zip_prefixes shop ON shop.geolocation_zip_code_prefix = seller_zip_code_prefix
