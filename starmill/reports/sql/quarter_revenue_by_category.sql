WITH
latest AS (SELECT date_trunc('quarter', max(order_purchase_timestamp))::DATE AS quarter_start FROM candidate_orders),
products AS (SELECT DISTINCT ON (product_id) * FROM product_rows ORDER BY load_no DESC, row_seq),
lines AS (
    SELECT
        quarter_start, product_category_name AS category, isodow(order_purchase_timestamp) >= 6 AS is_weekend,
        date_diff('quarter', order_purchase_timestamp::DATE, quarter_start) AS quarters_back,
        (if(abs(price) <= 1e12, price, 0)::TEXT::DEC(20, 2) * 100)::BIGINT AS cents
    FROM stored_lines JOIN stored_orders USING (order_id) JOIN products USING (product_id), latest
)
SELECT
    quarter_start, category, is_weekend,
    count(*) FILTER (quarters_back = 0) AS units,
    sum(if(quarters_back = 0, cents, 0))::BIGINT AS revenue_cents,
    count(*) FILTER (quarters_back = 4) AS prior_units,
    sum(if(quarters_back = 4, cents, 0))::BIGINT AS prior_revenue_cents
FROM lines WHERE quarters_back IN (0, 4) GROUP BY ALL
