SELECT
    ['year_category', 'year', 'category', 'total'][grouping(year, category) + 1] AS group_level,
    year,
    category,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0) AS revenue
FROM (
    SELECT
        order_id, price, year(order_purchase_timestamp) AS year,
        coalesce(product_category_name_english, 'untranslated') AS category
    FROM sales
    LEFT JOIN first_products p USING (product_id)
    LEFT JOIN translations t ON t.product_category_name = sales.category AND p.row_seq IS NOT NULL
)
GROUP BY CUBE (year, category)
