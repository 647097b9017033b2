-- Each distinct row of the fact after the change feed, and whether it keeps every constraint.
SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) = 1 AND (
    order_item_id IS NOT NULL AND total_item_value IS NOT NULL AND length(order_id) <= 50
    AND length(customer_zip_code_prefix) <= 10 AND length(order_status) <= 30
    AND customer_unique_id IN (SELECT customer_unique_id FROM judged_customers WHERE sound)
    AND product_id IN (SELECT product_id FROM judged_products WHERE sound)
    AND seller_id IN (SELECT seller_id FROM judged_sellers WHERE sound)
    AND purchase_date_key IN (SELECT date_key FROM calendar_days)
) IS TRUE AS is_kept
FROM (SELECT DISTINCT * FROM fact_incremental_merge)
