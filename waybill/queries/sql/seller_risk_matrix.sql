SELECT *, CASE WHEN orders >= 5 AND mean_score IS NOT NULL THEN row_number() OVER (
        PARTITION BY orders >= 5 AND mean_score IS NOT NULL
        ORDER BY mean_score, orders DESC, seller_id, seller_state NULLS LAST
    ) END AS risk_rank
FROM (
    SELECT seller_id, seller_state, count(DISTINCT order_id) AS orders, avg(is_late) AS late_rate,
        sum(review_score)::DOUBLE / count(review_score) AS mean_score,
        coalesce(avg((review_score BETWEEN 1 AND 2)::INT), 0) AS negative_review_rate
    FROM customer_sentiment
    GROUP BY ALL
)
