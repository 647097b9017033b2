SELECT seller_id,
    lpad(digits, greatest(5, length(digits))::INT, '0') AS seller_zip_code_prefix,
    seller_city, seller_state
FROM (
    SELECT *, string_split(seller_zip_code_prefix, '.')[1] AS digits
    FROM (
        SELECT regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FROM raw_sellers
    )
)
