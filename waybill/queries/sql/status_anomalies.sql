SELECT 'Status Mismatch (Anomalous Delivery)' AS anomaly, count(*) AS row_count,
    count(DISTINCT order_id) AS orders
FROM raw_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT 'Canceled but Delivered (Anomalous Flow)', count(*), count(DISTINCT order_id)
FROM raw_orders
WHERE order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL
