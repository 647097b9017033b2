-- The fact rows of every version of every order.
SELECT order_id, order_item_id, customer_unique_id, product_id, seller_id,
    customer_zip_code_prefix, purchase_date_key, order_status, clean_order_status,
    COLUMNS('^order_.*(_timestamp|_at|_date)$'), shipping_limit_date, price, freight_value,
    try_cast(price + freight_value AS DECIMAL(10, 2)) AS total_item_value,
    COLUMNS('_days$'), is_late, update_id
FROM order_versions
JOIN stage_customers USING (customer_id)
JOIN stage_order_items USING (order_id)
