SELECT period, count(order_id) AS items, count(DISTINCT order_id) AS orders,
    sum(total_item_value)::DECIMAL(20, 2) AS revenue, avg(1 - is_late) AS on_time_rate
FROM (
    VALUES ('day', 20180420, 20180420), ('range', 20171218, 20180107),
        ('quarter', 20180101, 20180331), ('year', 20170101, 20171231)
) AS periods (period, first_key, last_key)
LEFT JOIN executive_overview ON purchase_date_key BETWEEN first_key AND last_key
GROUP BY ALL
