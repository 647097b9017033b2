WITH limits AS (
    SELECT table_name, unnest(names) AS column_name, max_length
    FROM (VALUES
        ('dim_customers', ['customer_unique_id', 'customer_city'], 50),
        ('dim_customers', ['customer_state'], 10),
        ('dim_products', ['product_id', 'product_category_name_english'], 50),
        ('dim_products', ['product_weight_g', 'product_volume_cm3'], NULL),
        ('dim_sellers', ['seller_id', 'seller_city', 'seller_state'], 50),
        ('dim_geography', ['zip_code_prefix', 'state'], 10),
        ('dim_geography', ['city'], 50),
        ('dim_payments', ['order_id', 'payment_type'], 50),
        ('dim_payments', ['payment_value'], NULL),
        ('dim_date', ['quarter'], 10),
        ('dim_date', ['month_name', 'day_of_week'], 20),
        ('fact_order_items', ['order_id', 'customer_unique_id', 'product_id', 'seller_id'], 50),
        ('fact_order_items', ['customer_zip_code_prefix'], 10),
        ('fact_order_items', ['order_status'], 30),
        ('fact_order_items', ['clean_order_status'], 40),
        ('fact_order_items', ['price', 'freight_value', 'total_item_value'], NULL)
    ) AS declared(table_name, names, max_length)
),
offences AS (
    SELECT table_name, column_name
    FROM star_cells JOIN limits USING (table_name, column_name)
    -- Staged sizes are never null, so a null one didn't fit.
    WHERE length(cell) > max_length
        OR (column_name IN ('product_weight_g', 'product_volume_cm3') AND cell IS NULL)
    UNION ALL
    SELECT 'fact_order_items', 'total_item_value'
    FROM fact_order_items WHERE abs(price + freight_value) >= 100000000
)
SELECT table_name, column_name, max_length, count(offences.column_name) AS violations
FROM limits LEFT JOIN offences USING (table_name, column_name)
GROUP BY ALL
