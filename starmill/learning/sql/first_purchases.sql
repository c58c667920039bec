SELECT
    order_purchase_timestamp < DATE '2023-10-01' AS is_past,
    customer_unique_id,
    min(order_purchase_timestamp) AS first_bought,
    product_id
FROM sales JOIN first_customers USING (customer_id)
GROUP BY ALL
