SELECT stored_orders.* EXCLUDE (row_seq, load_no) REPLACE (latest.order_status AS order_status)
FROM stored_orders
JOIN (SELECT DISTINCT ON (order_id) * FROM accepted_orders ORDER BY load_no DESC) AS latest USING (order_id)
