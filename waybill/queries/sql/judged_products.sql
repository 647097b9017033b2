-- Each distinct row of the dimension, its copies, and whether it keeps the table's own constraints.
SELECT *, count(*) OVER (PARTITION BY product_id) = 1 AND (
    product_id IS NULL OR product_weight_g IS NULL OR product_volume_cm3 IS NULL
    OR greatest(length(product_id), length(product_category_name_english)) > 50
) IS NOT TRUE AS sound
FROM (SELECT *, count(*) AS copies FROM dim_products GROUP BY ALL)
