SELECT table_name, column_name, count(empty.column_name) AS null_count
FROM (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('dim_customers', ['customer_unique_id']),
        ('dim_products', ['product_id']),
        ('dim_sellers', ['seller_id']),
        ('dim_geography', ['zip_code_prefix']),
        ('dim_payments', ['order_id', 'payment_sequential']),
        ('dim_date', ['date_key', 'date', 'year', 'quarter', 'month_name', 'month_number',
            'day_of_week', 'is_weekend']),
        ('fact_order_items', ['order_id', 'order_item_id', 'customer_unique_id', 'product_id',
            'seller_id', 'customer_zip_code_prefix', 'purchase_date_key', 'order_status',
            'clean_order_status', 'price', 'freight_value', 'total_item_value', 'is_late'])
    ) AS required(table_name, names)
)
LEFT JOIN (FROM star_cells WHERE cell IS NULL) AS empty USING (table_name, column_name)
GROUP BY ALL
