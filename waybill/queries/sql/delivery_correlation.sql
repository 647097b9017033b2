SELECT pair, if(grouping(category) = 1, 'all', 'category') AS scope, category,
    count(*) AS row_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END AS correlation
FROM (
    SELECT 'volume_delivery' AS pair, product_category_name_english AS category,
        product_volume_cm3::DOUBLE AS x, actual_delivery_days AS y
    FROM bottleneck_analysis
    UNION ALL
    SELECT 'delivery_score', category, actual_delivery_days, review_score FROM category_scores
)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY pair, ROLLUP (category)
