WITH parcels AS MATERIALIZED (
    SELECT row_number() OVER () AS item, seller_state, customer_state, carrier_transit_days AS days,
        order_delivered_carrier_date AS began, order_delivered_customer_date AS ended,
        product_volume_cm3 AS volume
    FROM fact_order_items
    JOIN dim_sellers USING (seller_id)
    JOIN dim_customers USING (customer_unique_id)
    JOIN dim_products USING (product_id)
    WHERE carrier_transit_days IS NOT NULL
),
loads AS (
    SELECT own.item, own.seller_state, own.customer_state, own.days, own.began,
        coalesce(sum(other.volume), 0) AS under_way,
        coalesce(sum(other.volume) FILTER (other.began < own.began), 0) AS met
    FROM parcels AS own
    LEFT JOIN parcels AS other ON other.seller_state IS NOT DISTINCT FROM own.seller_state
        AND other.customer_state IS NOT DISTINCT FROM own.customer_state
        AND other.began <= own.began AND own.began < other.ended
    GROUP BY ALL
)
SELECT seller_state, customer_state, count(*) AS items,
    max(under_way)::DECIMAL(20, 2) AS peak_load_cm3,
    first(began ORDER BY under_way DESC, began) AS peak_at, avg(met::DOUBLE) AS mean_load_cm3,
    CASE WHEN min(met) < max(met) AND min(days) < max(days)
        THEN if(abs(corr(met, days)) < 1e-9, 0, corr(met, days))
    END AS correlation
FROM loads
GROUP BY ALL
