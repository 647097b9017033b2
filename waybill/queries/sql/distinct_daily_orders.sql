SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS orders,
    max(order_purchase_timestamp) AS last_purchase
FROM stage_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
