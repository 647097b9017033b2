SELECT order_id, order_item_id, dim_products.* EXCLUDE product_id, seller_state,
    COLUMNS('_days$'), is_late
FROM fact_order_items
JOIN dim_sellers USING (seller_id)
JOIN dim_products USING (product_id)
