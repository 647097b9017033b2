SELECT product_id,
    coalesce(nullif(product_category_name, 'nan'), 'unknown') AS product_category_name,
    coalesce(COLUMNS(* EXCLUDE (product_id, product_category_name)), 0)
FROM (
    SELECT regexp_replace(COLUMNS('_id$|_name$'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'),
        * EXCLUDE (product_id, product_category_name)
    FROM product_numbers
)
