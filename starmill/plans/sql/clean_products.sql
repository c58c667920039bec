SELECT * FROM imputed_products
