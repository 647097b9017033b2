SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
    value[2] AS non_null, null_count / nullif(row_count, 0) AS null_rate
FROM (
    SELECT 'raw_orders' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_order_payments' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_order_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_order_reviews' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_order_reviews) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_customers' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_products' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_sellers' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_sellers) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM (
            SELECT * REPLACE (if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
                if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng)
            FROM raw_geolocation)) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_category_translation' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*))] FROM raw_category_translation) ON COLUMNS(*))
)
