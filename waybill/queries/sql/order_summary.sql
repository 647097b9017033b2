SELECT baskets.*, coalesce(reviews, 0) AS reviews, min_score, mean_score
FROM (
    SELECT order_id, min(customer_unique_id) AS customer_unique_id,
        min(order_purchase_timestamp) AS purchased_at, count(*) AS items,
        count(DISTINCT seller_id) AS sellers, sum(total_item_value)::DECIMAL(20, 2) AS order_value,
        max(COLUMNS('_days$|is_late'))
    FROM fact_order_items
    GROUP BY order_id
) AS baskets
LEFT JOIN (
    SELECT order_id, count(review_score) AS reviews, min(review_score) AS min_score,
        avg(review_score) AS mean_score
    FROM stage_order_reviews
    GROUP BY order_id
) USING (order_id)
