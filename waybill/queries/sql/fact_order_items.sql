SELECT * EXCLUDE update_id FROM item_versions WHERE update_id IS NULL
