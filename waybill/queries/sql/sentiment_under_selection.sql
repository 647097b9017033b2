SELECT *, CASE WHEN scope = 'seller' AND orders >= 5 AND scored_rows > 0 THEN row_number() OVER (
        PARTITION BY scope, orders >= 5 AND scored_rows > 0
        ORDER BY mean_score, orders DESC, seller_id, seller_state NULLS LAST
    ) END AS risk_rank
FROM (
    SELECT ['variance', 'seller', 'all'][grouping(delivery_variance_days, seller_id)] AS scope,
        delivery_variance_days, seller_id, seller_state, count(DISTINCT order_id) AS orders,
        count(review_score) AS scored_rows, avg(is_late) AS late_rate,
        sum(review_score)::DOUBLE / count(review_score) AS mean_score,
        coalesce(avg((review_score BETWEEN 1 AND 2)::INT), 0) AS negative_review_rate,
        avg(review_score) FILTER (is_late = 1) - avg(review_score) FILTER (is_late = 0)
            AS star_penalty
    FROM cross_view_filter
    GROUP BY GROUPING SETS ((), (delivery_variance_days), (seller_id, seller_state))
)
