SELECT DISTINCT seller_id, order_purchase_timestamp::DATE AS purchase_date,
    count(*) OVER span AS items, avg(is_late) OVER span AS late_rate,
    avg(seller_processing_days) OVER span AS mean_processing_days,
    avg(seller_processing_days) OVER span < 3 AS target_met
FROM fact_order_items
WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
WINDOW span AS (
    PARTITION BY seller_id ORDER BY order_purchase_timestamp::DATE RANGE INTERVAL 89 DAY PRECEDING
)
