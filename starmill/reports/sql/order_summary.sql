SELECT order_id, customer_id, order_status, goods.*, paid.*, reviewed.*
FROM
    first_orders o,
    LATERAL (
        SELECT
            count(*) AS line_count, count(DISTINCT seller_id) AS seller_count,
            coalesce(sum(price), 0) AS goods_value, coalesce(sum(freight_value), 0) AS freight_value
        FROM first_lines WHERE order_id = o.order_id
    ) AS goods,
    LATERAL (
        SELECT count(*) AS payment_count, coalesce(sum(payment_value), 0) AS paid_value
        FROM first_payments WHERE order_id = o.order_id
    ) AS paid,
    LATERAL (
        SELECT
            count(*) AS review_count,
            first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, row_seq DESC) AS latest_review_score
        FROM first_reviews WHERE order_id = o.order_id
    ) AS reviewed
