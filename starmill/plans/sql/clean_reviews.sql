SELECT DISTINCT ON (review_id)
    review_id, order_id, review_score, coalesce(COLUMNS('_comment_'), 'no comment provided'),
    review_creation_date, review_answer_timestamp
FROM review_rows
ORDER BY row_seq
