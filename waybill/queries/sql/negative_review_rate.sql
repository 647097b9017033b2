SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category,
    count(review_score) AS scored_rows,
    count(*) FILTER (review_score BETWEEN 1 AND 2) AS negative_rows,
    negative_rows / greatest(scored_rows, 1) AS negative_review_rate
FROM category_scores
GROUP BY ROLLUP (category)
