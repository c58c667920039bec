SELECT category, floor((order_purchase_timestamp::DATE - DATE '2023-12-04') / 7)::INT AS week, count(*) AS units
FROM sales
GROUP BY ALL
