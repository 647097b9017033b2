WITH dated AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM fact_checked_merge
),
sales AS (
    SELECT purchase_month, count(*) AS items, count(DISTINCT order_id) AS orders,
        sum(total_item_value)::DECIMAL(20, 2) AS revenue, avg(1 - is_late) AS on_time_rate,
        avg(seller_processing_days) AS mean_processing_days,
        avg(carrier_transit_days) AS mean_transit_days
    FROM dated
    GROUP BY ROLLUP (purchase_month)
),
scores AS (
    SELECT purchase_month, avg((review_score BETWEEN 1 AND 2)::INT) AS negative,
        avg(review_score) FILTER (is_late = 1) - avg(review_score) FILTER (is_late = 0) AS penalty
    FROM dated JOIN stage_order_reviews USING (order_id)
    GROUP BY ROLLUP (purchase_month)
)
SELECT sales.*, coalesce(negative, 0) AS negative_review_rate, penalty AS late_star_penalty
FROM sales LEFT JOIN scores ON sales.purchase_month IS NOT DISTINCT FROM scores.purchase_month
