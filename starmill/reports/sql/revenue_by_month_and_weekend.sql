SELECT
    year(order_purchase_timestamp) AS year,
    month(order_purchase_timestamp) AS month,
    isodow(order_purchase_timestamp) >= 6 AS is_weekend,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    coalesce(sum(price), 0) AS revenue,
    coalesce(sum(freight_value), 0) AS freight,
    coalesce(sum(total_item_cost), 0) AS total_item_cost
FROM sales
GROUP BY ALL
