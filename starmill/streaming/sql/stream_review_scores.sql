SELECT
    date_trunc('month', review_creation_date)::DATE AS review_month,
    review_score::INT AS review_score,
    count(*) AS review_count,
    review_count / sum(review_count) OVER (PARTITION BY review_month) AS month_share
FROM (SELECT DISTINCT ON (review_id) * FROM review_rows WHERE review_id IS NOT NULL ORDER BY load_no DESC, row_seq)
WHERE review_score BETWEEN 1 AND 5 AND review_creation_date IS NOT NULL
GROUP BY 1, 2
