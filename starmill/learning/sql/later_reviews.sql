SELECT review_id, review_score <= 2 AS is_low
FROM first_reviews
WHERE review_score BETWEEN 1 AND 5 AND review_creation_date >= DATE '2023-10-01'
