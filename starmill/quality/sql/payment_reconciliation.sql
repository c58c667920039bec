WITH
due AS (
    SELECT order_id, sum((if(abs(amount) <= 1e12, amount, 0)::TEXT::DEC(20, 2) * 100)::BIGINT)::BIGINT AS cents
    FROM (SELECT order_id, unnest([price, freight_value]) AS amount FROM first_lines) GROUP BY ALL
),
paid AS (
    SELECT
        order_id,
        sum((if(abs(payment_value) <= 1e12, payment_value, 0)::TEXT::DEC(20, 2) * 100)::BIGINT)::BIGINT AS cents
    FROM first_payments GROUP BY ALL
)
SELECT
    order_id,
    coalesce(due.cents, 0) AS due_cents,
    coalesce(paid.cents, 0) AS paid_cents,
    paid_cents - due_cents AS difference_cents,
    CASE
        WHEN due.cents IS NULL THEN 'no_lines'
        WHEN paid.cents IS NULL THEN 'no_payments'
        WHEN difference_cents = 0 THEN 'matched'
        WHEN difference_cents > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS status
FROM due FULL JOIN paid USING (order_id)
