SELECT
    order_id,
    min(load_no) AS first_load_no,
    max(load_no) AS last_load_no,
    arg_min_null(order_status, load_no) AS first_status,
    arg_max_null(order_status, load_no) AS order_status,
    count(*) FILTER (order_status IS DISTINCT FROM previous) AS status_changes
FROM (
    SELECT *, lag(order_status, 1, order_status) OVER (PARTITION BY order_id ORDER BY load_no) AS previous
    FROM candidate_orders
)
GROUP BY order_id
