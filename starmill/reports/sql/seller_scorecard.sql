WITH
volume AS (
    SELECT
        seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0) AS revenue,
        count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_lines
    FROM sales GROUP BY ALL
),
opinion AS (
    SELECT seller_id, count(review_score) AS review_count, avg(review_score) AS mean_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sales)
    LEFT JOIN (FROM first_reviews WHERE review_score BETWEEN 1 AND 5) USING (order_id)
    GROUP BY ALL
)
SELECT * FROM volume JOIN opinion USING (seller_id)
