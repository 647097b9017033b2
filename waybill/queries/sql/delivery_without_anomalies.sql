WITH judged AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        unnest(['all_orders', 'no_anomalies', 'delivered_only']) AS population,
        unnest([
            true,
            clean_order_status IN (
                'Status Mismatch (Anomalous Delivery)', 'Canceled but Delivered (Anomalous Flow)'
            ) IS NOT TRUE,
            clean_order_status = 'delivered'
        ]) AS belongs
    FROM fact_order_items
),
figures AS (
    SELECT if(grouping(purchase_month) = 1, 'all', 'month') AS scope, purchase_month, population,
        count(*) FILTER (belongs) AS items, count(DISTINCT order_id) FILTER (belongs) AS orders,
        avg(1 - is_late) FILTER (belongs) AS on_time_rate,
        avg(seller_processing_days) FILTER (belongs) AS mean_processing_days,
        avg(carrier_transit_days) FILTER (belongs) AS mean_transit_days
    FROM judged
    GROUP BY population, ROLLUP (purchase_month)
)
SELECT *, on_time_rate - first_value(on_time_rate) OVER peers AS on_time_shift,
    mean_transit_days - first_value(mean_transit_days) OVER peers AS transit_shift
FROM figures
WINDOW peers AS (PARTITION BY scope, purchase_month ORDER BY population)
