SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS date, year(day)::INT AS year,
    'Q' || quarter(day) AS quarter, rpad(monthname(day), 9, ' ') AS month_name,
    month(day)::INT AS month_number, rpad(dayname(day), 9, ' ') AS day_of_week,
    (isodow(day) > 5)::INT AS is_weekend
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) AS days(day)
