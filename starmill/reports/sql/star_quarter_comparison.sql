SELECT
    customer_state, product_category_name_english AS category,
    count(DISTINCT order_id) FILTER (year(order_purchase_timestamp) = 2023) AS order_count,
    coalesce(sum(price) FILTER (year(order_purchase_timestamp) = 2023), 0) AS revenue,
    count(DISTINCT order_id) FILTER (year(order_purchase_timestamp) = 2022) AS prior_order_count,
    coalesce(sum(price) FILTER (year(order_purchase_timestamp) = 2022), 0) AS prior_revenue
FROM loaded_lines
JOIN loaded_orders USING (order_id)
JOIN imputed_products USING (product_id)
LEFT JOIN translations USING (product_category_name)
LEFT JOIN first_customers USING (customer_id)
WHERE year(order_purchase_timestamp) IN (2022, 2023) AND quarter(order_purchase_timestamp) = 4
GROUP BY ALL
