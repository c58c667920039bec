SELECT DISTINCT ON (review_id)
    review_id, order_id, review_score, coalesce(COLUMNS('_comment_'), 'no comment provided'),
    review_creation_date, review_answer_timestamp
FROM reviews_of_stored_orders
QUALIFY order_id = arg_min(order_id, load_no) OVER (PARTITION BY review_id)
ORDER BY load_no DESC
