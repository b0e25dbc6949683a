SELECT store_id, count(*) AS order_count, count(*) FILTER (days > 1) AS late_orders,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag, max(days) AS max_lag
FROM (
    SELECT o.store_id, (make_timestamp(epoch_us(r.received_at))::DATE - o.order_date)::INT AS days
    FROM silver_orders o JOIN first_orders r ON r.own_key = o.order_id
    WHERE o.order_date IS NOT NULL
)
GROUP BY store_id
