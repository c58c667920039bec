SELECT DISTINCT ON (seller_id) * EXCLUDE (row_seq, load_no)
FROM seller_rows
WHERE seller_id IS NOT NULL
ORDER BY load_no DESC, row_seq
