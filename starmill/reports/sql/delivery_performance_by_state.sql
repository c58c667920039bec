SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    customer_state,
    count(*) AS order_count,
    avg(delivery_time_days) AS mean_days,
    median(delivery_time_days) AS median_days,
    list(delivery_time_days ORDER BY delivery_time_days)[(9 * count(*) + 9) // 10] AS p90_days,
    avg((order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INT) AS late_share
FROM current_orders LEFT JOIN first_customers USING (customer_id)
WHERE delivery_time_days IS NOT NULL
GROUP BY 1, 2
