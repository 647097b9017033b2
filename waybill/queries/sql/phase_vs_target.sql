SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, phase, target_days,
    count(days) AS measured_items, avg(days) AS mean_days, avg(days) < target_days AS met
FROM phase_days
GROUP BY phase, target_days, ROLLUP (category)
