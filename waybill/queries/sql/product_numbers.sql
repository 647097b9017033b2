-- The raw products with their seven measures as numbers, null where unreadable.
SELECT product_id, product_category_name,
    nullif(nullif(COLUMNS(* EXCLUDE (product_id, product_category_name)), 'inf'), '-inf')
FROM (
    SELECT product_id, product_category_name,
        try_cast(regexp_extract(
            COLUMNS(* EXCLUDE (product_id, product_category_name)),
            '^[\pZ\t-\r\x{85}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\pZ\t-\r\x{85}]*$', 1
        ) AS DOUBLE)
    FROM raw_products
)
