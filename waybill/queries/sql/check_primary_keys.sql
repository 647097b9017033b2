SELECT table_name, key_text, key_number, count(*) AS row_count
FROM (
    SELECT 'dim_payments' AS table_name, order_id AS key_text, payment_sequential AS key_number,
        order_id IS NULL OR payment_sequential IS NULL AS has_null
    FROM dim_payments
    UNION ALL
    SELECT 'fact_order_items', order_id, order_item_id, order_id IS NULL OR order_item_id IS NULL
    FROM fact_order_items
    UNION ALL
    SELECT 'dim_customers', customer_unique_id, NULL, customer_unique_id IS NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', product_id, NULL, product_id IS NULL FROM dim_products
    UNION ALL SELECT 'dim_sellers', seller_id, NULL, seller_id IS NULL FROM dim_sellers
    UNION ALL SELECT 'dim_geography', zip_code_prefix, NULL, zip_code_prefix IS NULL
        FROM dim_geography
    UNION ALL SELECT 'dim_date', date_key::VARCHAR, NULL, date_key IS NULL FROM calendar_days
)
GROUP BY table_name, key_text, key_number
HAVING count(*) > 1 OR bool_or(has_null)
