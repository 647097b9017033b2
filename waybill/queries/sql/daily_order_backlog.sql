SELECT date,
    count(*) FILTER (approved <= date AND handed_over > date AND arrived > date) AS with_seller,
    count(*) FILTER (handed_over <= date AND arrived > date) AS with_carrier,
    count(*) FILTER (promised < date AND arrived > date) AS overdue
FROM calendar_days
LEFT JOIN (
    SELECT coalesce(COLUMNS('_at$|_date$')::DATE, 'infinity')
    FROM stage_orders
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
) AS milestones(approved, handed_over, arrived, promised)
    ON least(approved, handed_over, promised) <= date AND arrived > date
GROUP BY date
