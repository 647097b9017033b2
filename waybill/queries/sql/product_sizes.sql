SELECT product_id, column_name, measured
FROM (UNPIVOT product_numbers ON COLUMNS('_g$|_cm$') INTO NAME column_name VALUE measured)
