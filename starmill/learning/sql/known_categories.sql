SELECT
    product_id,
    lower(regexp_replace(product_category_name, padding, '', 'g')) AS known_category,
    known_category IS NOT NULL AND load_no = (SELECT min(load_no) FROM raw_products) AS is_example
FROM first_products, patterns
