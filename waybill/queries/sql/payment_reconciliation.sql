SELECT order_id, billed, paid,
    (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20, 2) AS difference,
    CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
        WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20, 2) AS billed
    FROM stage_order_items GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0))::DECIMAL(20, 2) AS paid
    FROM dim_payments GROUP BY ALL
) USING (order_id)
WHERE billed IS DISTINCT FROM paid
