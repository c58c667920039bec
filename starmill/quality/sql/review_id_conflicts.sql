SELECT
    review_id,
    count(DISTINCT order_id) AS order_count,
    first_order_id,
    min(load_no) FILTER (order_id != first_order_id) AS conflict_load_no,
    count(DISTINCT load_no) > 1 AS spans_loads
FROM (
    SELECT *, first(order_id) OVER (PARTITION BY review_id ORDER BY load_no, row_seq) AS first_order_id
    FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
)
GROUP BY ALL
HAVING order_count > 1
