SELECT order_purchase_timestamp::DATE AS purchase_date, count(*) AS order_count
FROM stage_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
