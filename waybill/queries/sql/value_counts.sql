SELECT column_name, raw_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value) AS place
FROM (
    SELECT 'order_status' AS column_name, order_status AS raw_value FROM raw_orders
    UNION ALL SELECT 'product_category_name', product_category_name FROM raw_products
)
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
