-- One row of no copies keeps an empty dimension in the list.
SELECT 'dim_customers' AS table_name, copies, sound FROM judged_customers
UNION ALL SELECT 'dim_products', copies, sound FROM judged_products
UNION ALL SELECT 'dim_sellers', copies, sound FROM judged_sellers
UNION ALL SELECT 'dim_geography', copies, sound FROM judged_geography
UNION ALL SELECT 'dim_payments', copies, sound FROM judged_payments
UNION ALL SELECT 'dim_date', 1, true FROM calendar_days
UNION ALL
SELECT 'dim_' || unnest(['customers', 'products', 'sellers', 'geography', 'payments']), 0, NULL
