WITH counts AS (
    SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS built_rows,
        coalesce(sum(copies) FILTER (copies > 1 OR NOT sound), 0)::BIGINT AS bad_rows
    FROM (
        FROM dimension_verdicts
        UNION ALL SELECT 'fact_order_items', 0, NULL
        UNION ALL
        SELECT 'fact_order_items', copies, (
            sound
            AND customer_unique_id IN (SELECT customer_unique_id FROM dim_customers)
            AND product_id IN (SELECT product_id FROM dim_products)
            AND seller_id IN (SELECT seller_id FROM dim_sellers)
            AND purchase_date_key IN (SELECT date_key FROM calendar_days)
        ) IS TRUE
        FROM judged_items
    )
    GROUP BY ALL
)
SELECT * EXCLUDE refused, if(refused, 'refused', 'loaded') AS status,
    if(refused, 0, built_rows) AS stored_rows
FROM (
    SELECT *, bad_rows > 0 OR table_name = 'fact_order_items' AND EXISTS (
        FROM counts
        WHERE bad_rows > 0
            AND table_name IN ('dim_customers', 'dim_products', 'dim_sellers', 'dim_date')
    ) AS refused
    FROM counts
)
