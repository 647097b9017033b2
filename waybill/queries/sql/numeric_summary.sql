WITH texts AS (
    SELECT 'raw_customers' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(['customer_zip_code_prefix'])::VARCHAR), [NULL])
        FROM raw_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(['order_item_id', 'price', 'freight_value'])::VARCHAR), [NULL])
        FROM raw_order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_order_payments' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(['payment_sequential', 'payment_installments',
            'payment_value'])::VARCHAR), [NULL])
        FROM raw_order_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_order_reviews' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(['review_score'])::VARCHAR), [NULL])
        FROM raw_order_reviews) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_products' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(* EXCLUDE (product_id, product_category_name))::VARCHAR),
            [NULL])
        FROM raw_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(['geolocation_zip_code_prefix', 'geolocation_lat',
            'geolocation_lng'])::VARCHAR), [NULL])
        FROM raw_geolocation) ON COLUMNS(*))
),
parsed AS (
    SELECT table_name, name AS column_name, try_cast(regexp_extract(unnest(value),
        '^[\pZ\t-\r\x{85}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\pZ\t-\r\x{85}]*$', 1
    ) AS DOUBLE) AS number
    FROM texts
)
SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT *, if(isfinite(number), number, NULL) AS x FROM parsed)
GROUP BY ALL
