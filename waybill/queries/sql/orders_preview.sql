SELECT row_number() OVER (ORDER BY first_rows)::INT AS place, *
FROM (FROM raw_orders ORDER BY ALL NULLS LAST LIMIT 5) AS first_rows
