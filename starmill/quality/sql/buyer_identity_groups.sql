WITH RECURSIVE
accounts AS (SELECT DISTINCT customer_id, customer_unique_id AS buyer FROM customer_rows),
reachable(buyer, other) AS (
    SELECT buyer, buyer FROM accounts
    UNION
    SELECT r.buyer, b.buyer FROM reachable r JOIN accounts a ON a.buyer = r.other JOIN accounts b USING (customer_id)
)
SELECT
    r.buyer AS customer_unique_id,
    min(other) AS group_id,
    count(DISTINCT other) AS group_size,
    count(DISTINCT customer_id) AS customer_count
FROM reachable r JOIN accounts a ON a.buyer = r.other
GROUP BY ALL
