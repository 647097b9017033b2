SELECT order_id, customer_id, order_status,
    try_cast(regexp_extract(
        regexp_replace(COLUMNS('_timestamp$|_at$|_date$'), '^0000.*', ''),
        '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ) AS TIMESTAMP)
FROM (
    SELECT regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM raw_orders
)
