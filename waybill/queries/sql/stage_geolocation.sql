SELECT lpad(digits, greatest(5, length(digits))::INT, '0') AS geolocation_zip_code_prefix,
    CASE WHEN isfinite(geolocation_lat) THEN geolocation_lat END AS geolocation_lat,
    CASE WHEN isfinite(geolocation_lng) THEN geolocation_lng END AS geolocation_lng,
    geolocation_city, geolocation_state
FROM (
    SELECT *, string_split(geolocation_zip_code_prefix, '.')[1] AS digits
    FROM (
        SELECT geolocation_lat, geolocation_lng,
            regexp_replace(COLUMNS('prefix|city|state'),
                '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FROM raw_geolocation
    )
)
