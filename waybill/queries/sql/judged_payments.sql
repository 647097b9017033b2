-- Each distinct row of the dimension, its copies, and whether it keeps the table's own constraints.
SELECT *, count(*) OVER (PARTITION BY order_id, payment_sequential) = 1 AND (
    order_id IS NULL OR payment_sequential IS NULL
    OR greatest(length(order_id), length(payment_type)) > 50
) IS NOT TRUE AS sound
FROM (SELECT *, count(*) AS copies FROM dim_payments GROUP BY ALL)
