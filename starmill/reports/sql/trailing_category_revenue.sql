WITH
daily AS (
    SELECT category, order_purchase_timestamp::DATE AS purchase_date, sum(price_cents) AS cents FROM sales GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(daily.purchase_date), max(daily.purchase_date), INTERVAL 1 DAY))::DATE
        AS purchase_date
    FROM daily
)
SELECT
    category,
    purchase_date,
    coalesce(cents, 0)::BIGINT AS revenue_cents,
    (sum(revenue_cents) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS revenue_7d_cents,
    (sum(revenue_cents) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS revenue_28d_cents
FROM (SELECT DISTINCT category FROM sales) CROSS JOIN calendar LEFT JOIN daily USING (category, purchase_date)
WINDOW by_day AS (PARTITION BY category ORDER BY purchase_date)
