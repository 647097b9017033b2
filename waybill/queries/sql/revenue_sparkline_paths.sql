SELECT scope, customer_state, count(*) AS days,
    string_agg(x || ',' || (50 - y), ' ' ORDER BY date) AS points,
    arg_max(x, date) AS last_x, arg_max(y, date) AS last_y
FROM scaled_daily_revenue
GROUP BY ALL
