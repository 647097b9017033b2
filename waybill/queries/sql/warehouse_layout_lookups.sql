SELECT table_name, column_name, lookup_value, count(*) AS row_count,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT 'fact_order_items' AS table_name,
        unnest(['purchase_date_key', 'seller_id', 'product_id', 'customer_unique_id'])
            AS column_name,
        unnest([purchase_date_key::VARCHAR, seller_id, product_id, customer_unique_id])
            AS lookup_value,
        total_item_value AS amount
    FROM fact_order_items
    UNION ALL SELECT 'dim_customers', 'customer_state', customer_state, NULL FROM dim_customers
    UNION ALL SELECT 'dim_sellers', 'seller_state', seller_state, NULL FROM dim_sellers
    UNION ALL
    SELECT 'dim_products', 'product_category_name_english', product_category_name_english, NULL
    FROM dim_products
)
WHERE lookup_value IS NOT NULL
GROUP BY table_name, column_name, lookup_value
QUALIFY row_number() OVER (
    PARTITION BY table_name, column_name
    ORDER BY count(*) DESC,
        if(column_name = 'purchase_date_key', lpad(lookup_value, 8, '0'), lookup_value)
) = 1
