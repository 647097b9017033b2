SELECT * EXCLUDE update_id
FROM item_versions
SEMI JOIN orders_upsert ON item_versions.order_id = orders_upsert.order_id
    AND item_versions.update_id IS NOT DISTINCT FROM orders_upsert.update_id
