SELECT 'order_delivered_carrier_date' AS column_name, order_status,
    count(order_delivered_carrier_date) AS present, count(*) - present AS missing
FROM raw_orders
WHERE order_status IS NOT NULL
GROUP BY order_status
UNION ALL
SELECT 'order_delivered_customer_date' AS column_name, order_status,
    count(order_delivered_customer_date) AS present, count(*) - present AS missing
FROM raw_orders
WHERE order_status IS NOT NULL
GROUP BY order_status
