WITH
distances AS (
    SELECT
        *,
        median(geolocation_lat) OVER (PARTITION BY geolocation_zip_code_prefix) AS lat,
        median(geolocation_lng) OVER (PARTITION BY geolocation_zip_code_prefix) AS lng,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(geolocation_lat - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(geolocation_lat)) * sin(radians(geolocation_lng - lng) / 2) ^ 2
        ))) AS distance_km
    FROM possible_points
)
SELECT row_seq, geolocation_zip_code_prefix, 'far' AS reason, distance_km FROM distances WHERE distance_km > 100
UNION ALL
SELECT row_seq, geolocation_zip_code_prefix, 'out_of_range', NULL
FROM point_rows ANTI JOIN possible_points USING (row_seq)
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
