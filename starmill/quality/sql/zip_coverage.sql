SELECT
    party,
    state,
    count(*) AS party_count,
    count(*) FILTER (zip IS NULL) AS no_zip,
    count(zip) FILTER (point_count IS NULL) AS unknown_zip,
    count(point_count) FILTER (geolocation_lat IS NULL OR geolocation_lng IS NULL) AS no_position,
    count(geolocation_lat + geolocation_lng) AS located
FROM (
    SELECT 'customer', customer_state, customer_zip_code_prefix FROM first_customers
    UNION ALL SELECT 'seller', seller_state, seller_zip_code_prefix FROM first_sellers
) AS parties(party, state, zip)
LEFT JOIN zip_prefixes ON geolocation_zip_code_prefix = zip
GROUP BY ALL
