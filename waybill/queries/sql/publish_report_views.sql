SELECT 'vw_executive_overview' AS view_name,
    'order_id,clean_order_status,purchase_date_key,date,year,quarter,month_name,customer_state,'
        || 'customer_city,price,freight_value,total_item_value,actual_delivery_days,is_late'
        AS column_names,
    count(*) AS row_count, count(DISTINCT order_id) AS orders,
    count(*) FILTER (is_late = 1) AS late_rows
FROM executive_overview
UNION ALL
SELECT 'vw_bottleneck_analysis' AS view_name,
    'order_id,order_item_id,product_category_name_english,product_weight_g,product_volume_cm3,'
        || 'seller_state,seller_processing_days,carrier_transit_days,actual_delivery_days,'
        || 'delivery_variance_days,is_late'
        AS column_names,
    count(*) AS row_count, count(DISTINCT order_id) AS orders,
    count(*) FILTER (is_late = 1) AS late_rows
FROM bottleneck_analysis
UNION ALL
SELECT 'vw_customer_sentiment' AS view_name,
    'order_id,clean_order_status,actual_delivery_days,delivery_variance_days,is_late,seller_id,'
        || 'seller_state,product_category_name_english,review_score,total_item_value'
        AS column_names,
    count(*) AS row_count, count(DISTINCT order_id) AS orders,
    count(*) FILTER (is_late = 1) AS late_rows
FROM customer_sentiment
