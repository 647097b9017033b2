-- Going through text rounds the number as written, not its binary approximation.
SELECT product_id,
    coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
    try_cast(product_weight_g::VARCHAR AS DECIMAL(10, 2)) AS product_weight_g,
    CASE WHEN 0 IN (product_length_cm, product_height_cm, product_width_cm) THEN 0::DECIMAL(10, 2)
        ELSE try_cast(
            (product_length_cm * product_height_cm * product_width_cm)::VARCHAR AS DECIMAL(10, 2))
    END AS product_volume_cm3
FROM stage_products
LEFT JOIN stage_category_translation USING (product_category_name)
