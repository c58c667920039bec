WITH
places AS (
    SELECT
        geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM possible_points GROUP BY ALL
),
trips AS (
    SELECT
        freight_value,
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2 AS haversine,
        2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km
    FROM sales
    LEFT JOIN first_customers USING (customer_id)
    LEFT JOIN first_sellers USING (seller_id)
    LEFT JOIN places a ON a.zip = seller_zip_code_prefix
    LEFT JOIN places b ON b.zip = customer_zip_code_prefix
)
SELECT
    coalesce(floor(km / 100) * 100, -1)::INT AS band_km,
    count(*) AS line_count, avg(km) AS mean_km, avg(freight_value) AS mean_freight
FROM trips
GROUP BY ALL
