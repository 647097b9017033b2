SELECT geolocation_zip_code_prefix AS zip_code_prefix,
    avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude,
    max(geolocation_state) AS state, max(geolocation_city) AS city
FROM stage_geolocation
GROUP BY ALL
