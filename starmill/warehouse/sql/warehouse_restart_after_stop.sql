SELECT
    phase,
    table_name,
    (
        SELECT count(*) FROM insertions i
        WHERE i.table_name = watched.table_name AND (phase = 'restarted' OR load_no < (SELECT max(load_no) FROM loads))
    ) AS row_count
FROM
    (VALUES ('before'), ('stopped'), ('restarted')) AS phases(phase),
    (VALUES ('dim_customers'), ('dim_orders'), ('fact_order_items')) AS watched(table_name)
