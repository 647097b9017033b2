SELECT regexp_replace(order_id, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS order_id,
    payment_sequential,
    regexp_replace(payment_type, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS payment_type,
    payment_installments, payment_value
FROM raw_order_payments
