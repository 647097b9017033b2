-- Every value of the star schema as text, with its table and column.
SELECT 'dim_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_sellers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_sellers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_geography' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_geography)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_payments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_payments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar_days)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_order_items)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
