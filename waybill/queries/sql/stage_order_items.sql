SELECT order_id, order_item_id, product_id, seller_id,
    try_cast(regexp_extract(
        regexp_replace(shipping_limit_date, '^0000.*', ''),
        '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ) AS TIMESTAMP) AS shipping_limit_date,
    price, freight_value
FROM (
    SELECT order_item_id, price, freight_value,
        regexp_replace(
            COLUMNS(['order_id', 'product_id', 'seller_id', 'shipping_limit_date']),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM raw_order_items
)
