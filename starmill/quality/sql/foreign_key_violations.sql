SELECT foreign_key, missing_id, count(*) AS child_rows, min(load_no) AS first_load_no
FROM (
    SELECT 'orders.customer_id', customer_id, load_no FROM raw_orders ANTI JOIN customer_rows USING (customer_id)
    UNION ALL
    SELECT 'order_reviews.order_id', order_id, load_no FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'order_payments.order_id', order_id, load_no FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'order_items.order_id', order_id, load_no FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'order_items.product_id', product_id, load_no FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'order_items.seller_id', seller_id, load_no FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
) AS orphans(foreign_key, missing_id, load_no)
WHERE missing_id IS NOT NULL
GROUP BY ALL
