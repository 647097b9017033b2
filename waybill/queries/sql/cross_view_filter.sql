SELECT *
FROM customer_sentiment
WHERE order_id IN (
    SELECT order_id FROM bottleneck_analysis
    WHERE product_volume_cm3 >= 20000 AND carrier_transit_days >= 7
)
