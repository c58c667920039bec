SELECT
    seller_id, revenue_cents, rank_no, so_far / overall AS cumulative_share,
    CASE
        WHEN 100 * (so_far - revenue_cents) < 80 * overall THEN 'A'
        WHEN 100 * (so_far - revenue_cents) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        seller_id,
        sum(price_cents)::BIGINT AS revenue_cents,
        row_number() OVER (ORDER BY revenue_cents DESC, seller_id) AS rank_no,
        sum(revenue_cents) OVER (ORDER BY revenue_cents DESC, seller_id) AS so_far,
        sum(revenue_cents) OVER () AS overall
    FROM sales WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING revenue_cents > 0
)
