SELECT o.order_id, o.order_date, d.* EXCLUDE (full_date)
FROM silver_orders o LEFT JOIN gold_dim_date d ON d.full_date = o.order_date
