SELECT * EXCLUDE is_kept FROM merged_items WHERE is_kept
