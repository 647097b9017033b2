-- Each distinct row of the fact, its copies, and whether it keeps the table's own constraints.
SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) = 1 AND (
    order_id IS NULL OR order_item_id IS NULL OR customer_unique_id IS NULL OR product_id IS NULL
    OR seller_id IS NULL OR customer_zip_code_prefix IS NULL OR purchase_date_key IS NULL
    OR order_status IS NULL OR total_item_value IS NULL
    OR greatest(length(order_id), length(customer_unique_id)) > 50
    OR greatest(length(product_id), length(seller_id)) > 50
    OR length(customer_zip_code_prefix) > 10 OR length(order_status) > 30
    OR length(clean_order_status) > 40
) IS NOT TRUE AS sound
FROM (SELECT *, count(*) AS copies FROM fact_order_items GROUP BY ALL)
