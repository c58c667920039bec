SELECT
    seller_state,
    customer_state,
    count(*) AS line_count,
    coalesce(sum(price), 0) AS revenue,
    coalesce(sum(freight_value), 0) AS freight,
    coalesce(sum(product_weight_g), 0) / 1000 AS weight_kg
FROM sales
LEFT JOIN first_customers USING (customer_id)
LEFT JOIN first_sellers USING (seller_id)
LEFT JOIN first_products USING (product_id)
GROUP BY ALL
