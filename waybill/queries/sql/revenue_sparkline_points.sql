SELECT date, revenue, x, y FROM scaled_daily_revenue WHERE scope = 'all'
