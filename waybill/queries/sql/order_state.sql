SELECT order_id, update_id, updated_at, clean_order_status, delivery_variance_days, is_late,
    count(DISTINCT update_id) OVER history AS changes, max(is_late) OVER history AS ever_late
FROM order_versions
WHERE update_id IS NOT NULL
WINDOW history AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
