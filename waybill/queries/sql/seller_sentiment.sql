SELECT seller_id, count(*) AS reviews,
    count(*) FILTER (review_score BETWEEN 1 AND 2) AS negative_reviews,
    negative_reviews / reviews AS negative_review_rate, avg(review_score) AS mean_score
FROM (
    SELECT DISTINCT review_id, order_id, review_score, seller_id
    FROM stage_order_reviews JOIN fact_order_items USING (order_id)
)
WHERE review_score IS NOT NULL AND seller_id IS NOT NULL
GROUP BY seller_id
