-- Each distinct row of the dimension, its copies, and whether it keeps the table's own constraints.
SELECT *, count(*) OVER (PARTITION BY customer_unique_id) = 1 AND (
    customer_unique_id IS NULL OR length(customer_state) > 10
    OR greatest(length(customer_unique_id), length(customer_city)) > 50
) IS NOT TRUE AS sound
FROM (SELECT *, count(*) AS copies FROM dim_customers GROUP BY ALL)
