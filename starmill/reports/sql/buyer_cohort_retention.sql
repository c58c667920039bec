SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers,
    first(active_buyers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
    active_buyers / cohort_size AS retention
FROM (
    SELECT
        customer_unique_id,
        date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
        min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM dated_orders JOIN first_customers USING (customer_id)
)
GROUP BY 1, 2
