SELECT *, product_category_name_english AS category FROM customer_sentiment
