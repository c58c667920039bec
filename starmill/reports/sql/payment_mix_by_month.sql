SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    payment_type,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    sum((if(abs(payment_value) <= 1e12, payment_value, 0)::TEXT::DEC(20, 2) * 100)::BIGINT)::BIGINT AS value_cents,
    value_cents / nullif(sum(value_cents) OVER (PARTITION BY purchase_month), 0) AS value_share,
    avg(payment_installments) AS mean_installments
FROM first_payments JOIN dated_orders USING (order_id)
GROUP BY 1, 2
