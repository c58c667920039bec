SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    step,
    list(date_diff('microsecond', began, ended) / 3600e6) AS hours
FROM current_orders, LATERAL (
    VALUES
        ('approval', order_purchase_timestamp, order_approved_at),
        ('handling', order_approved_at, order_delivered_carrier_date),
        ('transit', order_delivered_carrier_date, order_delivered_customer_date),
        ('total', order_purchase_timestamp, order_delivered_customer_date)
) AS steps(step, began, ended)
WHERE purchase_month IS NOT NULL AND began IS NOT NULL AND ended IS NOT NULL
GROUP BY ALL
