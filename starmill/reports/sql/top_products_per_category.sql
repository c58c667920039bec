SELECT
    year, category, (row_number() OVER (PARTITION BY year, category ORDER BY units DESC, product_id))::INT AS rank_no,
    product_id, units, revenue
FROM (
    SELECT
        year(order_purchase_timestamp) AS year, category, product_id,
        count(*) AS units, coalesce(sum(price), 0) AS revenue
    FROM sales GROUP BY ALL
)
QUALIFY rank_no <= 10
