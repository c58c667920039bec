WITH
main_cities AS (
    SELECT DISTINCT ON (zip_code_prefix) geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS main_city
    FROM point_rows WHERE geolocation_city != '' GROUP BY 1, 2 ORDER BY count(*) DESC, main_city
)
SELECT
    zip_code_prefix, customer_city, main_city,
    count(*) AS customer_count,
    levenshtein(customer_city, main_city)::INT AS edit_distance,
    edit_distance <= 2 AS is_typo
FROM first_customers JOIN main_cities ON zip_code_prefix = customer_zip_code_prefix
WHERE customer_city != '' AND customer_city != main_city
GROUP BY 1, 2, 3
