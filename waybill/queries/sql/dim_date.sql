SELECT calendar_days.*, count(order_id) AS order_count
FROM calendar_days
LEFT JOIN stage_orders ON order_purchase_timestamp::DATE = date
GROUP BY ALL
