SELECT
    strftime(order_purchase_timestamp, '%Y%m%d')::BIGINT AS date_key,
    isodow(order_purchase_timestamp) >= 6 AS is_weekend,
    count(DISTINCT order_id) AS order_count,
    count(*) AS row_count,
    max(load_no) AS last_load_no
FROM order_rows
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
