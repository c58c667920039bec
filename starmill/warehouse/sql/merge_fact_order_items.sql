SELECT
    order_id, order_item_id, product_id, seller_id, NULL::VARCHAR AS review_id, shipping_limit_date,
    price, freight_value, total_item_cost, order_purchase_timestamp,
    strftime(order_purchase_timestamp, '%Y%m%d')::BIGINT AS date_key
FROM stored_lines JOIN stored_orders USING (order_id)
