SELECT order_id, clean_order_status, purchase_date_key, date, year, quarter, month_name,
    customer_state, customer_city, price, freight_value, total_item_value,
    actual_delivery_days, is_late
FROM fact_order_items
JOIN dim_customers USING (customer_unique_id)
JOIN calendar_days ON date_key = purchase_date_key
