SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category,
    count(*) FILTER (is_late = 1) AS late_rows, count(*) FILTER (is_late = 0) AS other_rows,
    avg(review_score) FILTER (is_late = 1) AS late_mean_score,
    avg(review_score) FILTER (is_late = 0) AS other_mean_score,
    late_mean_score - other_mean_score AS star_penalty
FROM category_scores
WHERE review_score IS NOT NULL
GROUP BY ROLLUP (category)
HAVING count(*) > 0
