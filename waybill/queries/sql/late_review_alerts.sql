SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp,
    delivery_variance_days AS days_late
FROM order_versions
JOIN stage_order_reviews USING (order_id)
WHERE update_id IS NULL AND is_late = 1 AND review_score BETWEEN 1 AND 2
    AND epoch(review_answer_timestamp) - epoch(order_purchase_timestamp) BETWEEN 0 AND 90 * 86400
