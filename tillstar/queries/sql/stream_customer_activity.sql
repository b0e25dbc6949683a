SELECT customer_id, count(*) AS order_count, min(order_date) AS first_date, max(order_date) AS last_date,
    count(DISTINCT date_trunc('quarter', order_date)) AS quarter_count, quarter_count > 1 AS retained
FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
