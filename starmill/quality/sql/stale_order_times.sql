WITH
times AS (FROM candidate_orders UNPIVOT INCLUDE NULLS (moment FOR column_name IN (COLUMNS('_(timestamp|at|date)$'))))
SELECT
    order_id,
    column_name,
    arg_min_null(moment, load_no) AS stored_value,
    arg_max_null(moment, load_no) AS latest_value,
    max(load_no) AS latest_load_no,
    arg_max_null(order_status, load_no) AS latest_status
FROM times
GROUP BY ALL
HAVING stored_value IS DISTINCT FROM latest_value
