SELECT
    p.product_category_name,
    count(*) AS product_count,
    coalesce(same.kind, similar_name.kind, 'none') AS match_kind,
    if(same.kind IS NULL, similar_name.product_category_name_english, same.product_category_name_english)
        AS product_category_name_english
FROM first_products p CROSS JOIN patterns
LEFT JOIN (SELECT *, 'exact' AS kind FROM translations) AS same
    ON same.product_category_name IS NOT DISTINCT FROM p.product_category_name
LEFT JOIN (SELECT *, 'normalized' AS kind FROM translations) AS similar_name
    ON similar_name.product_category_name = lower(regexp_replace(p.product_category_name, padding, '', 'g'))
GROUP BY ALL
