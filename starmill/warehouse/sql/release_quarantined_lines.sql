WITH
arrivals AS (
    SELECT DISTINCT ON (order_id, order_item_id)
        order_id, order_item_id, load_no AS arrived_load_no,
        (SELECT min(load_no) FROM raw_orders WHERE order_id = l.order_id) AS order_from,
        (SELECT min(load_no) FROM raw_products WHERE product_id = l.product_id) AS product_from,
        if(seller_id IS NULL, load_no, (SELECT min(load_no) FROM raw_sellers WHERE seller_id = l.seller_id))
            AS seller_from
    FROM raw_order_items l
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    ORDER BY load_no, row_seq
)
SELECT
    order_id, order_item_id, arrived_load_no,
    concat_ws(
        ',',
        if(order_from <= arrived_load_no, NULL, 'order'),
        if(product_from <= arrived_load_no, NULL, 'product'),
        if(seller_from <= arrived_load_no, NULL, 'seller')
    ) AS waited_for,
    CASE WHEN order_from IS NOT NULL AND product_from IS NOT NULL AND seller_from IS NOT NULL
        THEN greatest(order_from, product_from, seller_from) END AS released_load_no
FROM arrivals
WHERE waited_for != ''
