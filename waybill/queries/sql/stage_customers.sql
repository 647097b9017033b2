SELECT customer_id, customer_unique_id,
    lpad(digits, greatest(5, length(digits))::INT, '0') AS customer_zip_code_prefix,
    customer_city, customer_state
FROM (
    SELECT *, string_split(customer_zip_code_prefix, '.')[1] AS digits
    FROM (
        SELECT regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FROM raw_customers
    )
)
