SELECT order_id, fault, date_diff('microsecond', early, expected) // 1000000 AS gap_seconds
FROM current_orders, LATERAL (
    VALUES
        ('approved_before_purchase', order_approved_at, order_purchase_timestamp),
        ('carrier_before_approved', order_delivered_carrier_date, order_approved_at),
        ('delivered_before_carrier', order_delivered_customer_date, order_delivered_carrier_date),
        ('delivered_before_purchase', order_delivered_customer_date, order_purchase_timestamp)
) AS steps(fault, early, expected)
WHERE early < expected
UNION ALL
SELECT order_id, 'delivered_without_time', NULL
FROM current_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
