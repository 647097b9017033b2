SELECT missing_date, min(missing_date) OVER run AS gap_start, (count(*) OVER run)::INT AS gap_days
FROM (
    SELECT missing_date, missing_date - row_number() OVER (ORDER BY missing_date)::INT AS run_id
    FROM (
        SELECT unnest(range(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
            AS missing_date
        FROM daily_order_volume
    )
    ANTI JOIN daily_order_volume ON purchase_date = missing_date
)
WINDOW run AS (PARTITION BY run_id)
