SELECT s.store_id, count(DISTINCT o.order_id) AS order_count,
    count(DISTINCT o.order_id) FILTER (o.status IN ('cancelled', 'canceled')) AS cancelled_orders,
    100 * cancelled_orders / nullif(order_count, 0) AS cancelled_percent,
    sum(f.revenue)::DECIMAL(25, 2) AS revenue,
    (sum(f.revenue) FILTER (o.status IN ('cancelled', 'canceled')))::DECIMAL(25, 2) AS cancelled_revenue
FROM silver_stores s
LEFT JOIN silver_orders o ON o.store_id = s.store_id
LEFT JOIN gold_fact_sales f ON f.order_id = o.order_id
GROUP BY s.store_id
