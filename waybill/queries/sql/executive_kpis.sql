SELECT ['month_state', 'month', 'state', 'all'][1 + grouping(purchase_month, customer_state)]
        AS scope,
    purchase_month, customer_state, count(*) AS items, count(DISTINCT order_id) AS orders,
    sum(total_item_value)::DECIMAL(20, 2) AS revenue, avg(1 - is_late) AS on_time_rate
FROM (SELECT *, date_trunc('month', date)::DATE AS purchase_month FROM executive_overview)
GROUP BY CUBE (purchase_month, customer_state)
HAVING count(*) > 0
