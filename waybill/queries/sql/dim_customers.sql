SELECT customer_unique_id, customer_city, customer_state
FROM stage_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id
    ORDER BY customer_id NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST
) = 1
