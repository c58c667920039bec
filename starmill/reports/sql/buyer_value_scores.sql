WITH
buyers AS (
    SELECT
        customer_unique_id,
        (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count,
        sum(price_cents)::BIGINT AS spend_cents
    FROM sales JOIN first_customers USING (customer_id)
    GROUP BY customer_unique_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
