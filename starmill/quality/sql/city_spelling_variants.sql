WITH
spellings AS (
    SELECT spelling, count(*) AS uses
    FROM (
        SELECT geolocation_city AS spelling FROM raw_geolocation
        UNION ALL SELECT customer_city FROM raw_customers
        UNION ALL SELECT seller_city FROM raw_sellers
    )
    GROUP BY ALL
)
SELECT
    city,
    sum(uses)::BIGINT AS row_count,
    count(*) AS spelling_count,
    first(spelling ORDER BY uses DESC, spelling) AS top_spelling,
    max(uses) AS top_spelling_rows
FROM spellings JOIN city_names USING (spelling)
GROUP BY ALL
