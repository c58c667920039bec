SELECT
    ['month_state', 'month', 'state', 'total'][grouping(purchase_month, customer_state) + 1] AS group_level,
    purchase_month,
    customer_state,
    count(*) AS order_count,
    count(DISTINCT customer_unique_id) AS buyers
FROM (SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month FROM dated_orders)
JOIN first_customers USING (customer_id)
GROUP BY CUBE (purchase_month, customer_state)
