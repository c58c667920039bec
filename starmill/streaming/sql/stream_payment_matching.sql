SELECT
    order_id,
    CASE WHEN count(o.row_seq) = 0 THEN 'no_order' WHEN count(p.row_seq) = 0 THEN 'unpaid' ELSE 'paid' END
        AS match_state,
    count(p.row_seq) AS payment_count,
    sum((if(abs(payment_value) <= 1e12, payment_value, 0)::TEXT::DEC(20, 2) * 100)::BIGINT)::BIGINT AS paid_cents
FROM first_orders o FULL JOIN first_payments p USING (order_id)
GROUP BY 1
