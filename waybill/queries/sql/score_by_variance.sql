SELECT delivery_variance_days, count(review_score) AS scored_rows, avg(review_score) AS mean_score
FROM customer_sentiment
GROUP BY ALL
