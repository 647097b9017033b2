SELECT date_trunc('month', purchased_at)::DATE AS cohort_month, is_late AS first_is_late,
    count(*) AS people, count(*) FILTER (came_back) AS returned, avg(came_back::INT) AS return_rate
FROM (
    SELECT *, EXISTS (
        FROM order_summary AS later
        WHERE later.customer_unique_id = earliest.customer_unique_id
            AND later.purchased_at > earliest.purchased_at
            AND later.purchased_at <= earliest.purchased_at + INTERVAL 180 DAY
    ) AS came_back
    FROM (
        FROM order_summary
        WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
        QUALIFY
            row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) = 1
    ) AS earliest
)
GROUP BY ALL
