SELECT
    product_category_name, measure,
    count(amount) AS known_count, count(*) - count(amount) AS missing_count, median(amount) AS median_value
FROM product_rows UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_(lenght|qty|g|cm)$')))
GROUP BY ALL
