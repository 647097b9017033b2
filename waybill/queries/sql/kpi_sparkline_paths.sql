WITH series AS (
    -- Each value is the fraction a / b, so that it can be scaled exactly.
    SELECT date, unnest(['revenue', 'orders', 'on_time_rate']) AS kpi,
        unnest([
            (coalesce(sum(total_item_value), 0) * 100)::HUGEINT,
            count(DISTINCT order_id),
            sum(1 - is_late)
        ]) AS a,
        unnest([100, 1, count(*)]) AS b
    FROM executive_overview
    GROUP BY date
),
bounded AS (
    SELECT *, min(date) OVER line AS first_day, max(date) OVER line AS last_day,
        arg_min([a, b], a / b) OVER line AS low, arg_max([a, b], a / b) OVER line AS high
    FROM series
    WINDOW line AS (PARTITION BY kpi)
),
scaled AS (
    SELECT kpi, date,
        coalesce(150 * (date - first_day) // nullif(last_day - first_day, 0), 0)::INT AS x,
        coalesce(50 * (a * low[2] - low[1] * b) * high[2]
            // nullif((high[1] * low[2] - low[1] * high[2]) * b, 0), 0)::INT AS y
    FROM bounded
)
SELECT kpi, count(*) AS days, string_agg(x || ',' || (50 - y), ' ' ORDER BY date) AS points,
    arg_max(x, date) AS last_x, arg_max(y, date) AS last_y
FROM scaled
GROUP BY ALL
