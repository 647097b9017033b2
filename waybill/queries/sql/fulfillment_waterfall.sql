SELECT *, sum(mean_days) OVER (PARTITION BY scope, seller_state ORDER BY step) AS cumulative_days
FROM (
    SELECT if(grouping(seller_state) = 1, 'all', 'state') AS scope, seller_state, step, phase,
        count(days) AS measured_items, avg(days) AS mean_days
    FROM phase_days
    GROUP BY step, phase, ROLLUP (seller_state)
)
