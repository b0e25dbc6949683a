SELECT store_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS full_date
FROM silver_orders GROUP BY store_id
