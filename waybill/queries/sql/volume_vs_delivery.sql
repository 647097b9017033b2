SELECT product_category_name_english AS category, count(*) AS items,
    avg(product_volume_cm3)::DOUBLE AS mean_volume_cm3,
    avg(product_weight_g)::DOUBLE AS mean_weight_g,
    avg(actual_delivery_days) AS mean_delivery_days
FROM bottleneck_analysis
GROUP BY ALL
