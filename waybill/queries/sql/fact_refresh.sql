SELECT * EXCLUDE (copies, sound)
FROM judged_items
WHERE sound
    AND customer_unique_id IN (SELECT customer_unique_id FROM judged_customers WHERE sound)
    AND product_id IN (SELECT product_id FROM judged_products WHERE sound)
    AND seller_id IN (SELECT seller_id FROM judged_sellers WHERE sound)
    AND purchase_date_key IN (SELECT date_key FROM calendar_days)
