SELECT if(grouping(seller_state) = 1, 'all', 'state') AS scope, seller_state, duration,
    count(*) AS value_count, quantile_disc(days, 0.5)::DOUBLE AS p50,
    quantile_disc(days, 0.9)::DOUBLE AS p90, quantile_disc(days, 0.99)::DOUBLE AS p99
FROM (
    UNPIVOT bottleneck_analysis
    ON seller_processing_days, carrier_transit_days, actual_delivery_days
    INTO NAME duration VALUE days
)
GROUP BY duration, ROLLUP (seller_state)
