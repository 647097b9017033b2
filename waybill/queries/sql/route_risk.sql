SELECT seller_state, customer_state, count(*) AS items, count(DISTINCT order_id) AS orders,
    avg(is_late) AS late_rate, avg(carrier_transit_days) AS mean_transit_days
FROM fact_order_items
JOIN dim_sellers USING (seller_id)
JOIN dim_customers USING (customer_unique_id)
GROUP BY ALL
