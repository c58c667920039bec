SELECT DISTINCT ON (date_key)
    strftime(order_purchase_timestamp, '%Y%m%d')::BIGINT AS date_key,
    order_purchase_timestamp AS order_date,
    day(order_date) AS day,
    month(order_date) AS month,
    year(order_date) AS year,
    isodow(order_date) >= 6 AS is_weekend
FROM dated_orders
ORDER BY row_seq
