SELECT
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days,
    count(*) AS review_count,
    avg(review_score) AS mean_score,
    count(*) FILTER (review_score <= 2) / count(*) AS low_share,
    count(*) FILTER (regexp_replace(review_comment_message, padding, '', 'g') != '') / count(*) AS commented_share
FROM first_reviews JOIN current_orders USING (order_id), patterns
WHERE review_score BETWEEN 1 AND 5 AND delay_days IS NOT NULL
GROUP BY 1
