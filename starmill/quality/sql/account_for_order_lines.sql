SELECT
    l.load_no,
    CASE
        WHEN l.order_id IS NULL OR l.product_id IS NULL THEN 'dropped'
        WHEN l.order_item_id IS NULL THEN 'null_key'
        WHEN c.row_seq IS NULL THEN 'repeat'
        WHEN s.load_no < l.load_no THEN 'already_stored'
        ELSE coalesce(c.lack, 'inserted')
    END AS fate,
    count(*) AS row_count,
    coalesce(sum(l.price), 0) AS price_total
FROM line_rows l
LEFT JOIN candidate_lines c ON c.row_seq = l.row_seq
LEFT JOIN stored_lines s ON s.order_id = l.order_id AND s.order_item_id = l.order_item_id
GROUP BY ALL
