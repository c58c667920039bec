WITH
cells AS (
    FROM (SELECT 'categories' AS source_name, load_no, COLUMNS('^product')::VARCHAR FROM raw_categories)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL FROM (SELECT 'customers' AS source_name, load_no, COLUMNS('^customer')::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL FROM (SELECT 'geolocation' AS source_name, load_no, COLUMNS('^geolocation')::VARCHAR FROM raw_geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL FROM (
        SELECT 'order_items' AS source_name, COLUMNS(* EXCLUDE (row_seq, load_no))::VARCHAR, load_no
        FROM raw_order_items
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL
    FROM (SELECT 'order_payments' AS source_name, load_no, COLUMNS('^order|^pay')::VARCHAR FROM raw_order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL
    FROM (SELECT 'order_reviews' AS source_name, load_no, COLUMNS('^order|^review')::VARCHAR FROM raw_order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL FROM (SELECT 'orders' AS source_name, load_no, COLUMNS('^order|^customer')::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL FROM (SELECT 'products' AS source_name, load_no, COLUMNS('^product')::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
    UNION ALL FROM (SELECT 'sellers' AS source_name, load_no, COLUMNS('^seller')::VARCHAR FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, load_no))))
),
compared AS (
    SELECT
        *,
        regexp_matches(column_name, '(lat|lng|item_id|price|value|sequential|installments|score|lenght|qty|_g|cm)$')
            AS is_number,
        CASE WHEN NOT is_number THEN cell WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT LIKE '%nan' THEN cell END AS known
    FROM cells
)
SELECT
    source_name, load_no, column_name,
    count(*) AS row_count,
    count(*) - count(known) AS null_count,
    count(DISTINCT known) AS distinct_count,
    (max(length(known)) FILTER (NOT is_number))::INT AS max_length
FROM compared
GROUP BY ALL
