SELECT DISTINCT ON (geolocation_zip_code_prefix)
    geolocation_zip_code_prefix,
    avg(geolocation_lat) AS geolocation_lat,
    avg(geolocation_lng) AS geolocation_lng,
    arg_min(geolocation_city, row_seq) AS geolocation_city,
    arg_min(geolocation_state, row_seq) AS geolocation_state
FROM point_rows
GROUP BY geolocation_zip_code_prefix, load_no
ORDER BY load_no
