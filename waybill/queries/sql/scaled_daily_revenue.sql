-- Each day's revenue and its place in the sparkline's box, overall and per customer state.
SELECT scope, customer_state, date, revenue,
    coalesce(150 * (date - min(date) OVER line)
        // nullif(max(date) OVER line - min(date) OVER line, 0), 0)::INT AS x,
    coalesce(50 * (cents - min(cents) OVER line)
        // nullif(max(cents) OVER line - min(cents) OVER line, 0), 0)::INT AS y
FROM (
    SELECT if(grouping(customer_state) = 1, 'all', 'state') AS scope, customer_state, date,
        coalesce(sum(total_item_value), 0)::DECIMAL(20, 2) AS revenue,
        (revenue * 100)::HUGEINT AS cents
    FROM executive_overview
    GROUP BY date, ROLLUP (customer_state)
)
WINDOW line AS (PARTITION BY scope, customer_state)
