SELECT zip, count(*) AS customers, lat, lng
FROM first_customers
JOIN (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM possible_points GROUP BY 1
) ON zip = customer_zip_code_prefix
GROUP BY ALL
