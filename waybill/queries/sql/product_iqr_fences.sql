SELECT fences.*, count(*) FILTER (measured < lower_fence OR measured > upper_fence) AS outliers
FROM (
    SELECT column_name, count(measured) AS value_count,
        quantile_cont(measured, 0.25) AS q1, quantile_cont(measured, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unnest(['product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'])
        AS names(column_name)
    LEFT JOIN product_sizes USING (column_name)
    GROUP BY column_name
) AS fences
LEFT JOIN product_sizes USING (column_name)
GROUP BY ALL
