WITH keys(table_name, link, value) AS (
    SELECT 'orders', 'order', order_id FROM stage_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM stage_order_items
    UNION ALL SELECT 'order_payments', 'order', order_id FROM dim_payments
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM stage_order_reviews
    UNION ALL SELECT 'orders', 'customer', customer_id FROM stage_orders
    UNION ALL SELECT 'customers', 'customer', customer_id FROM stage_customers
    UNION ALL SELECT 'order_items', 'product', product_id FROM stage_order_items
    UNION ALL SELECT 'products', 'product', product_id FROM stage_products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM stage_order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM stage_sellers
    UNION ALL SELECT 'products', 'category', product_category_name FROM stage_products
    UNION ALL SELECT 'category_translation', 'category', product_category_name
        FROM stage_category_translation
    UNION ALL SELECT 'customers', 'zip', customer_zip_code_prefix FROM stage_customers
    UNION ALL SELECT 'sellers', 'zip', seller_zip_code_prefix FROM stage_sellers
    UNION ALL SELECT 'geolocation', 'zip', geolocation_zip_code_prefix FROM stage_geolocation
),
links(from_table, to_table, link) AS (VALUES
    ('orders', 'order_items', 'order'), ('order_items', 'orders', 'order'),
    ('orders', 'order_payments', 'order'), ('order_payments', 'orders', 'order'),
    ('orders', 'order_reviews', 'order'), ('order_reviews', 'orders', 'order'),
    ('orders', 'customers', 'customer'), ('order_items', 'products', 'product'),
    ('order_items', 'sellers', 'seller'), ('products', 'category_translation', 'category'),
    ('customers', 'geolocation', 'zip'), ('sellers', 'geolocation', 'zip')
)
SELECT from_table, to_table, count(here.link) AS row_count,
    count(here.link) - count(here.value) AS null_keys,
    count(here.value) FILTER (there.value IS NULL) AS unmatched_rows,
    count(DISTINCT here.value) FILTER (there.value IS NULL) AS unmatched_keys
FROM links
LEFT JOIN keys AS here ON here.table_name = from_table AND here.link = links.link
LEFT JOIN (SELECT DISTINCT * FROM keys) AS there
    ON there.table_name = to_table AND there.link = links.link AND there.value = here.value
GROUP BY ALL
