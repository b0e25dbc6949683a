SELECT @date_key(full_date) AS date_key, full_date, year(full_date)::SMALLINT AS year,
    quarter(full_date)::SMALLINT AS quarter, month(full_date)::SMALLINT AS month, week(full_date)::SMALLINT AS week,
    isodow(full_date)::SMALLINT AS day_of_week, day(full_date)::SMALLINT AS day_of_month
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM silver_orders
)
