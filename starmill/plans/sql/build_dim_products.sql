SELECT * FROM imputed_products LEFT JOIN translations USING (product_category_name)
