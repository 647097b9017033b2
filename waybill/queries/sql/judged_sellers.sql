-- Each distinct row of the dimension, its copies, and whether it keeps the table's own constraints.
SELECT *, count(*) OVER (PARTITION BY seller_id) = 1 AND (
    seller_id IS NULL OR greatest(length(seller_id), length(seller_city), length(seller_state)) > 50
) IS NOT TRUE AS sound
FROM (SELECT *, count(*) AS copies FROM dim_sellers GROUP BY ALL)
