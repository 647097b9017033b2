-- Each distinct row of the dimension, its copies, and whether it keeps the table's own constraints.
SELECT *, count(*) OVER (PARTITION BY zip_code_prefix) = 1 AND (
    zip_code_prefix IS NULL OR length(city) > 50
    OR greatest(length(zip_code_prefix), length(state)) > 10
) IS NOT TRUE AS sound
FROM (SELECT *, count(*) AS copies FROM dim_geography GROUP BY ALL)
