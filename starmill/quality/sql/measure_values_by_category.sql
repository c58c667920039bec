SELECT product_category_name, measure, coalesce(list(amount) FILTER (amount IS NOT NULL), []) AS amounts
FROM product_rows UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_(lenght|qty|g|cm)$')))
GROUP BY ALL
