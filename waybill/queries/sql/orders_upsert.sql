FROM stage_order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL BY NAME
FROM stage_orders ANTI JOIN stage_order_updates USING (order_id)
