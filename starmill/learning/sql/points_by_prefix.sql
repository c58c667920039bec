SELECT geolocation_zip_code_prefix, list([geolocation_lat, geolocation_lng]) AS points FROM possible_points GROUP BY 1
