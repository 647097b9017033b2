SELECT order_id, clean_order_status, actual_delivery_days, delivery_variance_days, is_late,
    seller_id, seller_state, product_category_name_english, review_score, total_item_value
FROM fact_order_items
JOIN stage_order_reviews USING (order_id)
JOIN dim_sellers USING (seller_id)
JOIN dim_products USING (product_id)
