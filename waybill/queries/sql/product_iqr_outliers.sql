SELECT product_id, column_name, measured, if(measured < lower_fence, 'low', 'high') AS side
FROM product_sizes
JOIN product_iqr_fences USING (column_name)
WHERE measured NOT BETWEEN lower_fence AND upper_fence
