WITH
patterns AS (
    SELECT
        '(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])-\d\d-\d\d'
        || '([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?' AS readable_time,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS padding
),

-- DuckDB has no NFKD. Besides accents, this covers the compatibility forms that city names are known to have.
city_names AS (
    SELECT
        spelling,
        lower(regexp_replace(regexp_replace(strip_accents(plain), '[^\x00-\x7f]', '', 'g'), padding, '', 'g')) AS city
    FROM (
        SELECT geolocation_city AS spelling FROM raw_geolocation
        UNION SELECT customer_city FROM raw_customers
        UNION SELECT seller_city FROM raw_sellers
    ),
    patterns,
    (
        SELECT
            string_agg(chr(code::INT + 65248), '' ORDER BY code) AS full_width,
            string_agg(chr(code::INT), '' ORDER BY code) AS narrow
        FROM range(33, 127) AS printable(code)
    ),
    LATERAL (
        SELECT translate(replace(spelling, 'ﬁ', 'fi'), full_width || 'ªº¹²³' || chr(160), narrow || 'ao123 ') AS plain
    )
),

-- Every raw row, with its values cleaned.
order_rows AS (
    SELECT *, floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6)::INT
        AS delivery_time_days
    FROM (
        SELECT
            row_seq, load_no, order_id, customer_id, order_status,
            CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'), readable_time)
                THEN TRY_CAST(COLUMNS('_(timestamp|at|date)$') AS TIMESTAMP) END
        FROM raw_orders, patterns
    )
),
review_rows AS (
    SELECT
        row_seq, load_no, review_id, order_id, review_score, review_comment_title, review_comment_message,
        CASE WHEN regexp_full_match(COLUMNS('_(timestamp|date)$'), readable_time)
            THEN TRY_CAST(COLUMNS('_(timestamp|date)$') AS TIMESTAMP) END
    FROM raw_order_reviews, patterns
),
line_rows AS (
    SELECT *, price + freight_value AS total_item_cost
    FROM (
        SELECT raw_order_items.* REPLACE (
            CASE WHEN regexp_full_match(shipping_limit_date, readable_time)
                THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
            if(isnan(price), NULL, price) AS price,
            if(isnan(freight_value), NULL, freight_value) AS freight_value
        )
        FROM raw_order_items, patterns
    )
),
payment_rows AS (
    SELECT * REPLACE (
        lower(payment_type) AS payment_type, if(isnan(payment_value), NULL, payment_value) AS payment_value
    )
    FROM raw_order_payments
),
customer_rows AS (
    SELECT raw_customers.* REPLACE (
        city AS customer_city, upper(regexp_replace(customer_state, padding, '', 'g')) AS customer_state
    )
    FROM raw_customers LEFT JOIN city_names ON spelling = customer_city, patterns
    WHERE customer_unique_id IS NOT NULL
),
seller_rows AS (
    SELECT raw_sellers.* REPLACE (city AS seller_city, upper(seller_state) AS seller_state)
    FROM raw_sellers LEFT JOIN city_names ON spelling = seller_city
),
point_rows AS (
    SELECT raw_geolocation.* REPLACE (
        if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
        if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng,
        city AS geolocation_city
    )
    FROM raw_geolocation LEFT JOIN city_names ON spelling = geolocation_city
    WHERE geolocation_zip_code_prefix IS NOT NULL
),
product_rows AS (
    SELECT
        row_seq, load_no, product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
        COLUMNS('_(lenght|qty|g|cm)$')::DOUBLE
    FROM raw_products
),
category_rows AS (
    SELECT row_seq, load_no, lower(regexp_replace(COLUMNS('^product_'), padding, '', 'g')) FROM raw_categories, patterns
),

-- One row per key, over all loads.
first_orders AS (SELECT DISTINCT ON (order_id) * FROM order_rows WHERE order_id IS NOT NULL ORDER BY row_seq),
dated_orders AS (FROM first_orders WHERE order_purchase_timestamp IS NOT NULL),
current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM order_rows WHERE order_id IS NOT NULL ORDER BY load_no DESC, row_seq
),
first_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_rows WHERE customer_id IS NOT NULL ORDER BY row_seq
),
first_sellers AS (
    SELECT DISTINCT ON (seller_id)
        seller_rows.* REPLACE (regexp_replace(seller_state, padding, '', 'g') AS seller_state)
    FROM seller_rows, patterns WHERE seller_id IS NOT NULL ORDER BY row_seq
),
first_products AS (SELECT DISTINCT ON (product_id) * FROM raw_products WHERE product_id IS NOT NULL ORDER BY row_seq),
first_reviews AS (SELECT DISTINCT ON (review_id) * FROM review_rows WHERE review_id IS NOT NULL ORDER BY row_seq),
first_lines AS (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM line_rows
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL ORDER BY row_seq
),
first_payments AS (
    SELECT DISTINCT ON (order_id, payment_sequential) * FROM payment_rows
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL ORDER BY row_seq
),
translations AS (
    SELECT DISTINCT ON (product_category_name) product_category_name, product_category_name_english
    FROM category_rows ORDER BY row_seq
),
imputed_products AS (
    SELECT DISTINCT ON (product_id)
        product_id, product_category_name,
        coalesce(
            COLUMNS('_(lenght|qty|g|cm)$'),
            median(COLUMNS('_(lenght|qty|g|cm)$')) OVER (PARTITION BY product_category_name)
        )
    FROM product_rows ORDER BY row_seq
),
zip_prefixes AS (
    SELECT
        geolocation_zip_code_prefix,
        count(*) AS point_count,
        avg(geolocation_lat) AS geolocation_lat,
        avg(geolocation_lng) AS geolocation_lng,
        arg_min(geolocation_city, row_seq) AS geolocation_city,
        arg_min(geolocation_state, row_seq) AS geolocation_state
    FROM point_rows GROUP BY ALL
),
possible_points AS (FROM point_rows WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180),
sales AS (
    SELECT
        first_lines.*, customer_id, order_purchase_timestamp, order_delivered_carrier_date,
        coalesce(product_category_name, 'unknown') AS category,
        (if(abs(price) <= 1e12, price, 0)::TEXT::DEC(20, 2) * 100)::BIGINT AS price_cents
    FROM first_lines JOIN dated_orders USING (order_id) LEFT JOIN first_products USING (product_id)
),

-- What a warehouse takes when the loads are merged in turn. A stored row has the number of the load that brought it.
loads AS (
    SELECT load_no FROM raw_categories UNION SELECT load_no FROM raw_customers UNION SELECT load_no FROM raw_geolocation
    UNION SELECT load_no FROM raw_order_items UNION SELECT load_no FROM raw_order_payments
    UNION SELECT load_no FROM raw_order_reviews UNION SELECT load_no FROM raw_orders
    UNION SELECT load_no FROM raw_products UNION SELECT load_no FROM raw_sellers
),
candidate_orders AS (
    SELECT DISTINCT ON (order_id, load_no) * FROM order_rows WHERE order_id IS NOT NULL ORDER BY row_seq
),
accepted_orders AS (
    FROM candidate_orders o
    WHERE order_purchase_timestamp IS NOT NULL AND (
        customer_id IS NULL
        OR EXISTS (FROM customer_rows c WHERE c.customer_id = o.customer_id AND c.load_no <= o.load_no)
    )
),
stored_orders AS (SELECT DISTINCT ON (order_id) * FROM accepted_orders ORDER BY load_no),
reviews_of_stored_orders AS (
    SELECT r.*
    FROM (SELECT DISTINCT ON (review_id, load_no) * FROM review_rows WHERE review_id IS NOT NULL ORDER BY row_seq) r
    JOIN stored_orders o ON o.order_id = r.order_id AND o.load_no <= r.load_no
),
stored_payments AS (
    SELECT DISTINCT ON (p.order_id, payment_sequential) p.*
    FROM payment_rows p JOIN stored_orders o ON o.order_id = p.order_id AND o.load_no <= p.load_no
    WHERE payment_sequential IS NOT NULL ORDER BY p.load_no, p.row_seq
),
candidate_lines AS (
    SELECT DISTINCT ON (order_id, order_item_id, load_no)
        *,
        CASE
            WHEN NOT EXISTS (FROM stored_orders o WHERE o.order_id = l.order_id AND o.load_no <= l.load_no)
                THEN 'no_order'
            WHEN NOT EXISTS (FROM raw_products p WHERE p.product_id = l.product_id AND p.load_no <= l.load_no)
                THEN 'no_product'
            WHEN NOT EXISTS (FROM raw_sellers s WHERE s.seller_id = l.seller_id AND s.load_no <= l.load_no)
                AND seller_id IS NOT NULL THEN 'no_seller'
        END AS lack
    FROM line_rows l WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    ORDER BY row_seq
),
stored_lines AS (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM candidate_lines WHERE lack IS NULL ORDER BY load_no
),
table_names AS (
    SELECT unnest([
        'dim_date', 'dim_geolocation', 'dim_product_name', 'dim_products', 'dim_customers', 'dim_sellers', 'dim_orders',
        'dim_orders_details', 'dim_order_payments', 'fact_order_items'
    ]) AS table_name
),
insertions(table_name, load_no) AS (
    SELECT 'dim_date', min(load_no) FROM candidate_orders
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_purchase_timestamp::DATE
    UNION ALL SELECT 'dim_geolocation', min(load_no) FROM point_rows GROUP BY geolocation_zip_code_prefix
    UNION ALL SELECT 'dim_product_name', min(load_no) FROM category_rows
    WHERE product_category_name IS NOT NULL GROUP BY product_category_name
    UNION ALL SELECT 'dim_products', min(load_no) FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL SELECT 'dim_customers', min(load_no) FROM customer_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL SELECT 'dim_sellers', min(load_no) FROM raw_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id
    UNION ALL SELECT 'dim_orders', load_no FROM stored_orders
    UNION ALL SELECT 'dim_orders_details', min(load_no) FROM reviews_of_stored_orders GROUP BY review_id
    UNION ALL SELECT 'dim_order_payments', load_no FROM stored_payments
    UNION ALL SELECT 'fact_order_items', load_no FROM stored_lines
),
sizes_after_each_load AS (
    SELECT
        load_no, table_name,
        (SELECT count(*) FROM insertions i WHERE i.table_name = t.table_name AND i.load_no <= l.load_no) AS row_count
    FROM loads l, table_names t
),

-- What a warehouse takes when all rows come as one load.
loaded_orders AS (
    FROM dated_orders WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM first_customers)
),
loaded_lines AS (
    FROM first_lines SEMI JOIN loaded_orders USING (order_id) SEMI JOIN first_products USING (product_id)
    WHERE seller_id IS NULL OR seller_id IN (SELECT seller_id FROM first_sellers)
),
sizes_after_full_load(table_name, row_count) AS (
    SELECT 'dim_date', count(DISTINCT order_purchase_timestamp::DATE) FROM dated_orders
    UNION ALL SELECT 'dim_geolocation', count(*) FROM zip_prefixes
    UNION ALL SELECT 'dim_product_name', count(product_category_name) FROM translations
    UNION ALL SELECT 'dim_products', count(*) FROM first_products
    UNION ALL SELECT 'dim_customers', count(*) FROM first_customers
    UNION ALL SELECT 'dim_sellers', count(*) FROM first_sellers
    UNION ALL SELECT 'dim_orders', count(*) FROM loaded_orders
    UNION ALL SELECT 'dim_orders_details', count(*) FROM first_reviews SEMI JOIN loaded_orders USING (order_id)
    UNION ALL SELECT 'dim_order_payments', count(*) FROM first_payments SEMI JOIN loaded_orders USING (order_id)
    UNION ALL SELECT 'fact_order_items', count(*) FROM loaded_lines
),
rejections_in_full_load(table_name, reason) AS (
    SELECT 'dim_geolocation', 'null_geolocation_zip_code_prefix' FROM raw_geolocation
    WHERE geolocation_zip_code_prefix IS NULL
    UNION ALL SELECT 'dim_product_name', 'null_product_category_name' FROM raw_categories
    WHERE product_category_name IS NULL
    UNION ALL SELECT 'dim_products', 'null_product_id' FROM raw_products WHERE product_id IS NULL
    UNION ALL SELECT 'dim_sellers', 'null_seller_id' FROM raw_sellers WHERE seller_id IS NULL
    UNION ALL SELECT 'dim_customers', CASE
        WHEN customer_id IS NULL THEN 'null_customer_id' WHEN customer_unique_id IS NULL THEN 'null_customer_unique_id'
    END FROM raw_customers
    UNION ALL SELECT 'dim_orders', 'null_order_id' FROM raw_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'dim_orders', if(order_purchase_timestamp IS NULL, 'null_order_purchase_timestamp', 'unknown_customer_id')
    FROM first_orders ANTI JOIN loaded_orders USING (order_id)
    UNION ALL SELECT 'dim_orders_details', 'null_review_id' FROM raw_order_reviews WHERE review_id IS NULL
    UNION ALL SELECT 'dim_orders_details', if(order_id IS NULL, 'null_order_id', 'unknown_order_id')
    FROM first_reviews ANTI JOIN loaded_orders USING (order_id)
    UNION ALL SELECT 'dim_order_payments', CASE
        WHEN order_id IS NULL THEN 'null_order_id' WHEN payment_sequential IS NULL THEN 'null_payment_sequential'
    END FROM raw_order_payments
    UNION ALL SELECT 'dim_order_payments', 'unknown_order_id'
    FROM first_payments ANTI JOIN loaded_orders USING (order_id)
    UNION ALL SELECT 'fact_order_items', CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN order_item_id IS NULL THEN 'null_order_item_id'
        WHEN product_id IS NULL THEN 'null_product_id'
    END FROM raw_order_items
    UNION ALL SELECT 'fact_order_items', CASE
        WHEN order_id NOT IN (SELECT order_id FROM loaded_orders) THEN 'unknown_order_id'
        WHEN product_id NOT IN (SELECT product_id FROM first_products) THEN 'unknown_product_id'
        WHEN seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM first_sellers) THEN 'unknown_seller_id'
    END FROM first_lines
)
