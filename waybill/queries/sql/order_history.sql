WITH versions AS (
    SELECT DISTINCT * FROM stage_orders
    UNION ALL BY NAME
    SELECT * RENAME (updated_at AS valid_from) FROM stage_order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, valid_from), update_id, valid_from, (
    SELECT min(later.valid_from) FROM versions AS later
    WHERE later.order_id = own.order_id
        AND (own.valid_from IS NULL OR later.valid_from > own.valid_from)
) AS valid_to
FROM versions AS own
