WITH
spans AS (
    SELECT
        order_purchase_timestamp::DATE AS opens,
        if(order_delivered_customer_date < opens, opens, order_delivered_customer_date::DATE) AS closes,
        order_estimated_delivery_date::DATE AS promised
    FROM current_orders
    WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status NOT IN ('canceled', 'unavailable'), true)
),
calendar AS (SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS calendar_date FROM spans)
SELECT
    calendar_date,
    count(*) FILTER (opens = calendar_date) AS opened,
    count(*) FILTER (closes = calendar_date) AS closed,
    count(*) FILTER (coalesce(closes > calendar_date, true)) AS open_orders,
    count(*) FILTER (coalesce(closes > calendar_date, true) AND promised < calendar_date) AS overdue_orders
FROM calendar JOIN spans ON opens <= calendar_date
GROUP BY ALL
