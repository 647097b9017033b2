-- Each row of the logistics view twice, once for each phase.
SELECT seller_state, product_category_name_english AS category, unnest([1, 2]) AS step,
    unnest(['seller_processing', 'carrier_transit']) AS phase, unnest([3, 7]) AS target_days,
    unnest([seller_processing_days, carrier_transit_days]) AS days
FROM bottleneck_analysis
