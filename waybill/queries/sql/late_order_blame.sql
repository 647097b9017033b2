SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    coalesce(
        ['neither', 'seller', 'carrier', 'both'][
            1 + (seller_processing_days >= 3)::INT + 2 * (carrier_transit_days >= 7)::INT],
        'unknown') AS cause,
    count(*) AS items, count(DISTINCT order_id) AS orders,
    sum(total_item_value)::DECIMAL(20, 2) AS revenue,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_deadline_items,
    avg(delivery_variance_days) AS mean_days_late
FROM fact_order_items
WHERE is_late = 1
GROUP BY ALL
