WITH
imputed AS (
    SELECT
        row_seq, load_no, product_id, product_category_name,
        coalesce(
            COLUMNS('_(lenght|qty|g|cm)$'),
            median(COLUMNS('_(lenght|qty|g|cm)$')) OVER (PARTITION BY load_no, product_category_name)
        )
    FROM product_rows
),
names AS (SELECT DISTINCT ON (load_no, product_category_name) * EXCLUDE (row_seq) FROM category_rows ORDER BY row_seq)
SELECT DISTINCT ON (product_id) * EXCLUDE (row_seq, load_no)
FROM imputed LEFT JOIN names USING (load_no, product_category_name)
WHERE product_id IS NOT NULL
ORDER BY load_no DESC, row_seq
