SELECT
    order_id,
    order_purchase_timestamp < DATE '2023-10-01' AS is_past,
    date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6 AS actual_days
FROM current_orders
WHERE actual_days IS NOT NULL
