WITH waits AS (
    SELECT DISTINCT order_id, customer_state, date, clean_order_status, actual_delivery_days,
        coalesce(actual_delivery_days, CASE
            WHEN clean_order_status IN ('created', 'processing', 'shipped')
            THEN DATE '2018-10-31' - date
        END)::INT AS wait_days
    FROM executive_overview
),
counts AS (
    SELECT if(grouping(customer_state) = 1, 'all', 'state') AS scope, customer_state, wait_days,
        count(*) AS waited, count(actual_delivery_days) AS arrived
    FROM waits
    WHERE wait_days >= 0
    GROUP BY wait_days, ROLLUP (customer_state)
)
SELECT scope, customer_state, wait_days, at_risk, arrived, waited - arrived AS still_open,
    1 - product(1 - arrived / at_risk) OVER (PARTITION BY scope, customer_state ORDER BY wait_days)
        AS delivered_share
FROM (
    SELECT *, (sum(waited) OVER longer)::BIGINT AS at_risk
    FROM counts
    WINDOW longer AS (PARTITION BY scope, customer_state ORDER BY wait_days DESC)
)
