-- Every exported order and every change of one, with its durations. Exports have no update_id.
SELECT *, coalesce(delivery_variance_days > 0, false)::INT AS is_late
FROM (
    SELECT * EXCLUDE (bought, approved, handed_over, arrived, promised),
        strftime(order_purchase_timestamp, '%Y%m%d')::INT AS purchase_date_key,
        CASE (order_status, arrived IS NULL)
            WHEN ('delivered', true) THEN 'Status Mismatch (Anomalous Delivery)'
            WHEN ('canceled', false) THEN 'Canceled but Delivered (Anomalous Flow)'
            ELSE order_status
        END AS clean_order_status,
        if(approved <= handed_over, (handed_over - approved) // 86400, NULL)::INT
            AS seller_processing_days,
        if(handed_over <= arrived, (arrived - handed_over) // 86400, NULL)::INT
            AS carrier_transit_days,
        if(order_status = 'delivered', (arrived - bought) // 86400, NULL)::INT
            AS actual_delivery_days,
        ((arrived - promised) // 86400)::INT AS delivery_variance_days
    FROM (
        SELECT *, epoch(order_purchase_timestamp)::BIGINT AS bought,
            epoch(order_approved_at)::BIGINT AS approved,
            epoch(order_delivered_carrier_date)::BIGINT AS handed_over,
            epoch(order_delivered_customer_date)::BIGINT AS arrived,
            epoch(order_estimated_delivery_date)::BIGINT AS promised
        FROM (FROM stage_orders UNION ALL BY NAME SELECT DISTINCT * FROM stage_order_updates)
    )
)
