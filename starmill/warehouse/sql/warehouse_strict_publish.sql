WITH
kept_orders AS (SELECT DISTINCT ON (order_id, load_no) * FROM order_rows ORDER BY row_seq),
kept_reviews AS (SELECT DISTINCT ON (review_id, load_no) * FROM review_rows ORDER BY row_seq),
kept_lines AS (FROM line_rows WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
ids(kind, id, load_no) AS (
    SELECT 'customer', customer_id, load_no FROM customer_rows
    UNION ALL SELECT 'order', order_id, load_no FROM raw_orders
    UNION ALL SELECT 'product', product_id, load_no FROM raw_products
    UNION ALL SELECT 'seller', seller_id, load_no FROM raw_sellers
    UNION ALL SELECT 'review', review_id, load_no FROM raw_order_reviews
    UNION ALL SELECT 'category', product_category_name, load_no FROM raw_categories
),
uses(kind, id, load_no) AS (
    SELECT 'customer', customer_id, load_no FROM kept_orders WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'order', order_id, load_no FROM kept_reviews
    UNION ALL SELECT 'order', order_id, load_no FROM raw_order_payments
    UNION ALL SELECT 'order', order_id, load_no FROM kept_lines
    UNION ALL SELECT 'product', product_id, load_no FROM kept_lines
    UNION ALL SELECT 'seller', seller_id, load_no FROM kept_lines WHERE seller_id IS NOT NULL
),
faults AS (
    SELECT load_no FROM ids WHERE id IS NULL
    UNION SELECT load_no FROM uses u ANTI JOIN ids i ON i.kind = u.kind AND i.id = u.id AND i.load_no <= u.load_no
    UNION SELECT load_no FROM raw_order_payments WHERE payment_sequential IS NULL
    UNION SELECT k.load_no FROM kept_lines k JOIN raw_order_items r USING (row_seq)
    WHERE k.order_item_id IS NULL OR (k.shipping_limit_date IS NULL) != (r.shipping_limit_date IS NULL)
    UNION SELECT k.load_no FROM kept_reviews k JOIN raw_order_reviews r USING (row_seq)
    WHERE (k.review_creation_date IS NULL) != (r.review_creation_date IS NULL)
        OR (k.review_answer_timestamp IS NULL) != (r.review_answer_timestamp IS NULL)
    UNION SELECT k.load_no FROM kept_orders k JOIN raw_orders r USING (row_seq)
    WHERE k.order_purchase_timestamp IS NULL
        OR (k.order_approved_at IS NULL) != (r.order_approved_at IS NULL)
        OR (k.order_delivered_carrier_date IS NULL) != (r.order_delivered_carrier_date IS NULL)
        OR (k.order_delivered_customer_date IS NULL) != (r.order_delivered_customer_date IS NULL)
        OR (k.order_estimated_delivery_date IS NULL) != (r.order_estimated_delivery_date IS NULL)
    UNION SELECT later.load_no FROM kept_reviews earlier JOIN kept_reviews later USING (review_id)
    WHERE earlier.load_no < later.load_no AND earlier.order_id != later.order_id
),
statuses AS (
    SELECT
        load_no,
        CASE WHEN load_no = refused THEN 'refused' WHEN load_no > refused THEN 'blocked' ELSE 'published' END AS status
    FROM loads, (SELECT min(load_no) AS refused FROM faults)
)
SELECT
    *,
    (
        SELECT count(DISTINCT (order_id, order_item_id)) FROM kept_lines JOIN statuses earlier USING (load_no)
        WHERE earlier.status = 'published' AND earlier.load_no <= s.load_no
    ) AS fact_rows
FROM statuses s
