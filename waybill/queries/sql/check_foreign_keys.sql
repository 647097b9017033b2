SELECT column_name, missing_value, count(*) AS row_count, count(DISTINCT order_id) AS orders
FROM (
    SELECT 'customer_unique_id' AS column_name, customer_unique_id AS missing_value, order_id
    FROM fact_order_items ANTI JOIN dim_customers USING (customer_unique_id)
    UNION ALL
    SELECT 'product_id', product_id, order_id
    FROM fact_order_items ANTI JOIN dim_products USING (product_id)
    UNION ALL
    SELECT 'seller_id', seller_id, order_id
    FROM fact_order_items ANTI JOIN dim_sellers USING (seller_id)
    UNION ALL
    SELECT 'purchase_date_key', purchase_date_key::VARCHAR, order_id
    FROM fact_order_items ANTI JOIN calendar_days ON date_key = purchase_date_key
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
