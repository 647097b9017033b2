SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name,
    coalesce(sum(n - 1), 0)::BIGINT AS extra_rows, count(*) FILTER (n > 1) AS repeated_ids
FROM (SELECT count(*) AS n FROM raw_customers GROUP BY customer_id)
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name,
    coalesce(sum(n - 1), 0)::BIGINT AS extra_rows, count(*) FILTER (n > 1) AS repeated_ids
FROM (SELECT count(*) AS n FROM raw_orders GROUP BY order_id)
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name,
    coalesce(sum(n - 1), 0)::BIGINT AS extra_rows, count(*) FILTER (n > 1) AS repeated_ids
FROM (SELECT count(*) AS n FROM raw_products GROUP BY product_id)
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name,
    coalesce(sum(n - 1), 0)::BIGINT AS extra_rows, count(*) FILTER (n > 1) AS repeated_ids
FROM (SELECT count(*) AS n FROM raw_sellers GROUP BY seller_id)
